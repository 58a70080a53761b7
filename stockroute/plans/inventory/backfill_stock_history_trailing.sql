WITH asked AS (
    SELECT product_id, requisition_date::DATE AS date_report, qty_available::DOUBLE AS qty_on_hand,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 1)::DOUBLE AS qty_ordered
    FROM purchase_requisition_line
    WHERE uom_name IS NOT NULL AND requisition_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
    QUALIFY row_number() OVER (PARTITION BY product_id, date_report ORDER BY qty_on_hand, qty_ordered) = 1
)
SELECT a.product_id, p.default_code AS product_code, p.tmpl_name AS product_name, qty_on_hand, qty_ordered,
       coalesce(round((sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12))
            / 26)::DECIMAL(38, 12), 1), 0)::DOUBLE
           AS avg_4_wk_sale,
       date_report
FROM asked a, product_product p, stock_move m
WHERE p.id = a.product_id AND m.product_id = a.product_id
  AND state = 'done' AND uom_name IS NOT NULL AND location_id = 12 AND location_dest_id <> 12
  AND write_date::DATE >= date_report - 30 AND write_date::DATE <= date_report AND isodow(write_date) <> 7
GROUP BY ALL
