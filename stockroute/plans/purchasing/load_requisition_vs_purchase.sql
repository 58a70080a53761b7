WITH asked AS (
    SELECT product_id, requisition_date::DATE AS date_report, uom_name, sum(product_qty) AS asked,
           sum(qty_to_purchase) AS needed, coalesce(sum(pending_in), 0) AS pending_in,
           coalesce(sum(pending_out), 0) AS pending_out, avg(qty_available)::DECIMAL(38, 10) AS stock
    FROM purchase_requisition_line
    WHERE uom_name IS NOT NULL AND requisition_date::DATE = DATE '2024-01-19'
    GROUP BY ALL
), bought AS (
    SELECT product_id, create_date::DATE AS date_report,
           sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS bought
    FROM purchase_order_line WHERE order_state = 'approved' GROUP BY ALL
), classed AS (
    SELECT *, coalesce(round(stock, 2), 0) AS qoh, coalesce(round(asked, 2), 0) AS qty_ordered,
           coalesce(round(bought, 2), 0) AS qty_purchased,
           CASE WHEN bought > 0 AND needed IS NOT NULL
                THEN ['less purchased', 'purchased', 'more purchased'][sign(round(bought - needed, 2)) + 2]
                WHEN round(coalesce(bought, 0) - coalesce(needed, 0), 2) <= 0 AND qoh >= qty_ordered
                THEN 'purchase not required' ELSE 'not purchased' END AS state
    FROM asked LEFT JOIN bought USING (product_id, date_report)
)
SELECT product_id, p.default_code AS product_code, p.tmpl_name AS product_name, c.name AS product_categ_name,
       p.can_stock, qoh::DOUBLE AS qoh, uom_name, qty_ordered::DOUBLE AS qty_ordered,
       pending_out::DOUBLE AS pending_out_qty, pending_in::DOUBLE AS pending_in_qty,
       coalesce(needed, 0)::DOUBLE AS qty_2_purchase, qty_purchased::DOUBLE AS qty_purchased, state, date_report
FROM classed, product_product p, product_category c
WHERE p.id = product_id AND c.id = p.categ_id
QUALIFY row_number() OVER (PARTITION BY product_id, date_report ORDER BY qoh, uom_name) = 1
