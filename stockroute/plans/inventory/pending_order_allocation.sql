WITH ledger AS (
    SELECT id, product_id, write_date, write_date::DATE AS moved_on,
           if(location_dest_id IN (12, 61), 1, -1) AS direction,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units IS NOT NULL
), stock AS (
    SELECT product_id, sum(direction * units) AS stock FROM ledger WHERE moved_on <= DATE '2024-01-19' GROUP BY ALL
), queue AS (
    SELECT l.id AS line_id, order_id, product_id, date_delivery, product_uom_qty AS wanted,
           coalesce(stock, 0) + wanted
               - sum(wanted) OVER (PARTITION BY product_id ORDER BY date_delivery, order_id, l.id) AS left_over
    FROM sale_order_line l JOIN sale_order o ON o.id = order_id LEFT JOIN stock USING (product_id)
    WHERE state = 'progress' AND date_delivery > DATE '2024-01-19' AND product_id IS NOT NULL AND product_uom_qty > 0
)
SELECT line_id, order_id, product_id, date_delivery, wanted::DOUBLE AS qty,
       least(wanted, greatest(left_over, 0))::DOUBLE AS allocated,
       (wanted - least(wanted, greatest(left_over, 0)))::DOUBLE AS shortfall
FROM queue
