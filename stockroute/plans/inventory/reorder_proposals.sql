WITH ledger AS (
    SELECT id, product_id, write_date, write_date::DATE AS moved_on,
           if(location_dest_id IN (12, 61), 1, -1) AS direction,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units IS NOT NULL
), stock AS (
    SELECT product_id, sum(direction * units) AS stock FROM ledger WHERE moved_on <= DATE '2024-01-19' GROUP BY ALL
), promised AS (
    SELECT product_id, sum(product_uom_qty) AS promised FROM sale_order_line, sale_order o
    WHERE o.id = order_id AND state = 'progress' AND date_order <= DATE '2024-01-19'
      AND date_delivery > DATE '2024-01-19'
    GROUP BY ALL
), rules AS (
    SELECT id AS product_id, default_code,
           [r FOR r IN orderpoints IF r.active AND r.product_min_qty + r.product_max_qty IS NOT NULL][1] AS rule
    FROM product_product WHERE can_stock
)
SELECT product_id, default_code AS product_code, coalesce(stock, 0)::DOUBLE AS qoh,
       coalesce(promised, 0)::DOUBLE AS qty_pending, rule.product_min_qty::DOUBLE AS min_qty,
       rule.product_max_qty::DOUBLE AS max_qty,
       greatest(rule.product_max_qty - coalesce(stock, 0) + coalesce(promised, 0), 0)::DOUBLE AS qty_to_order
FROM rules LEFT JOIN stock USING (product_id) LEFT JOIN promised USING (product_id)
WHERE coalesce(stock, 0) - coalesce(promised, 0) < rule.product_min_qty
