WITH bought AS (
    SELECT partner_id, order_id, order_name, product_id, create_date::DATE AS date_report,
           sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS bought
    FROM purchase_order_line
    WHERE order_state = 'approved' AND uom_name IS NOT NULL
      AND create_date::DATE = DATE '2024-01-19'
    GROUP BY ALL
), arrived AS (
    SELECT product_id, date_report, sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS arrived
    FROM stock_move
    JOIN (SELECT DISTINCT order_id, date_planned::DATE AS date_report FROM purchase_order_line)
      ON order_id = purchase_id
    WHERE state = 'done' AND location_dest_id = 12 AND location_id <> 12
    GROUP BY ALL
), classed AS (
    SELECT *, coalesce(round(bought, 2), 0)::DOUBLE AS qty_purchased,
           coalesce(round(arrived, 2), 0)::DOUBLE AS qty_received,
           coalesce(['less received', 'received', 'more received'][sign(round(arrived - bought, 2)) + 2],
                    'not received') AS state
    FROM bought LEFT JOIN arrived USING (product_id, date_report)
)
SELECT s.id AS supplier_id, s.name AS supplier_name, order_id AS po_id, order_name AS po_name, p.id AS product_id,
       p.default_code AS product_code, p.tmpl_name AS product_name, qty_purchased, qty_received, state, date_report
FROM classed j JOIN res_partner s ON s.id = j.partner_id LEFT JOIN product_product p ON p.id = j.product_id
QUALIFY row_number() OVER (
    PARTITION BY s.id, p.id, date_report ORDER BY order_id, order_name, qty_purchased, qty_received, state) = 1
