WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT o.name AS order_name, state AS order_state, date_order, confirmation_date, date_delivery, a.name AS agent_name,
       route_name, invoice_number, receipt_ref, invoice_state, default_code AS product_code, tmpl_name AS product_name,
       quantity::DOUBLE AS quantity
FROM sale_order o, sale_order_line l, account_invoice_line i, product_product p, res_partner a, profiles f
WHERE order_id = o.id AND sale_line_id = l.id AND p.id = i.product_id
  AND a.id = o.partner_id AND f.partner_id = a.id AND route_id IS NOT NULL
  AND state IN ('progress', 'done') AND confirmation_date::DATE = DATE '2024-01-19'
  AND date_delivery = DATE '2024-01-20'
