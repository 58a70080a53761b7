WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT o.name AS order_name, date_order, date_delivery, default_code AS product_code, tmpl_name AS product_name,
       product_uom_qty::DOUBLE AS qty, a.name AS agent_name, c.name AS customer_name, route_id,
       (product_uom_qty::DECIMAL(38, 3) * price_unit)::DOUBLE AS sale_value
FROM sale_order o LEFT JOIN profiles USING (partner_id)
LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
LEFT JOIN res_partner a ON a.id = o.partner_id LEFT JOIN res_partner c ON c.id = customer_id
WHERE date_order = DATE '2024-01-20' AND state NOT IN ('draft', 'cancel')
