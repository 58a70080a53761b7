SELECT o.id AS so_id, o.name AS so_name, a.id AS agent_id, a.name AS agent_name, return_code AS return_no, product_id,
       default_code AS product_code, tmpl_name AS product_name,
       product_returned_quantity::DOUBLE AS product_returned_quantity,
       (r.product_returned_quantity::DECIMAL(38, 3) * unit_sale_price)::DOUBLE AS product_return_value,
       reason_code AS claim_origine, r.create_date AS date_create, return_date::DATE AS date_report
FROM product_return_line r, sale_order o, res_partner a, product_product p
WHERE o.id = try_cast(regexp_extract(split_part(order_ref, ',', 2), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
  AND a.id = r.partner_id AND p.id = product_id AND reason_code IS NOT NULL
  AND return_date::DATE = DATE '2024-01-19'
QUALIFY row_number() OVER (PARTITION BY o.id, p.id, date_report ORDER BY a.id, return_code,
                           product_returned_quantity, product_return_value, reason_code, r.create_date) = 1
