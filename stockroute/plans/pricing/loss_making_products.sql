WITH last_lines AS (
    SELECT product_id, invoice_type, price_unit, price_unit::DECIMAL(38, 2) * uom_factor AS per_unit, date_invoice,
           uom_name
    FROM account_invoice_line WHERE invoice_state IN ('open', 'paid')
    QUALIFY row_number() OVER (PARTITION BY product_id, invoice_type ORDER BY create_date DESC NULLS FIRST, id DESC) = 1
)
SELECT p.id AS product_id, default_code AS product_code, coalesce(tmpl_name, '-') AS product_name, c.name AS category,
       list_price::DOUBLE AS sale_price, list_price::DOUBLE AS cost_price,
       coalesce(price_unit, 0)::DOUBLE AS invoice_price, round(coalesce(per_unit, 0), 2)::DOUBLE AS unit_cost,
       coalesce(uom_name, '-') AS uom_name
FROM product_product p JOIN product_category c ON c.id = categ_id
LEFT JOIN last_lines b ON b.product_id = p.id AND invoice_type = 'in_invoice'
WHERE active AND sale_ok AND coalesce(per_unit, 0) > list_price
