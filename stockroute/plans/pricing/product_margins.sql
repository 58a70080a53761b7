WITH last_lines AS (
    SELECT product_id, invoice_type, price_unit, price_unit::DECIMAL(38, 2) * uom_factor AS per_unit, date_invoice,
           uom_name
    FROM account_invoice_line WHERE invoice_state IN ('open', 'paid')
    QUALIFY row_number() OVER (PARTITION BY product_id, invoice_type ORDER BY create_date DESC NULLS FIRST, id DESC) = 1
)
SELECT p.id AS product_id, default_code AS product_code, coalesce(tmpl_name, p.name, '-') AS product_name,
       c.name AS category, list_price::DOUBLE AS list_price, standard_price::DOUBLE AS standard_price,
       coalesce(b.price_unit, 0)::DOUBLE AS purchase_price,
       round(coalesce(b.per_unit, 0), 2)::DOUBLE AS purchase_unit_price,
       b.date_invoice AS purchase_date, coalesce(b.uom_name, '-') AS purchase_uom,
       coalesce(s.price_unit, 0)::DOUBLE AS sale_price,
       round(coalesce(s.per_unit, 0), 2)::DOUBLE AS sale_unit_price,
       s.date_invoice AS sale_date, coalesce(s.uom_name, '-') AS sale_uom
FROM product_product p JOIN product_category c ON c.id = categ_id
LEFT JOIN last_lines b ON b.product_id = p.id AND b.invoice_type = 'in_invoice'
LEFT JOIN last_lines s ON s.product_id = p.id AND s.invoice_type = 'out_invoice'
WHERE active AND sale_ok AND p.id IN (
    SELECT l.product_id FROM sale_order_line l, sale_order o
    WHERE o.id = order_id AND state IN ('progress', 'done') AND date_confirm = DATE '2024-01-18')
QUALIFY p.id = min(p.id) OVER (PARTITION BY default_code)
