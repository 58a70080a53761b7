WITH ledger AS (
    SELECT id, product_id, write_date, write_date::DATE AS moved_on,
           if(location_dest_id IN (12, 61), 1, -1) AS direction,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units IS NOT NULL
), balances AS (
    SELECT DISTINCT product_id, write_date,
           sum(direction * units) OVER (PARTITION BY product_id ORDER BY write_date) AS balance
    FROM ledger
), seen AS (
    SELECT DISTINCT product_id, create_date, qty_available FROM purchase_requisition_line
    WHERE product_id IS NOT NULL AND qty_available IS NOT NULL
      AND create_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
)
SELECT s.product_id, create_date AS seen_at, qty_available::DOUBLE AS qty_seen,
       coalesce(balance, 0)::DOUBLE AS qty_in_ledger, (qty_available - coalesce(balance, 0))::DOUBLE AS difference
FROM seen s ASOF LEFT JOIN balances b ON s.product_id = b.product_id AND create_date >= write_date
