WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT date_order, date_delivery, a.name AS agent_name, a.phone AS agent_phone, c.name AS customer_name,
       o.name AS order_name, default_code AS product_code, tmpl_name AS product_name, product_uom_qty::DOUBLE AS qty,
       price_unit::DOUBLE AS price_unit, (product_uom_qty::DECIMAL(38, 3) * price_unit)::DOUBLE AS sale_value,
       route_id, route_name
FROM sale_order o LEFT JOIN profiles USING (partner_id)
LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
LEFT JOIN product_category leaf ON leaf.id = categ_id LEFT JOIN product_category up ON up.id = leaf.parent_id
LEFT JOIN res_partner a ON a.id = o.partner_id LEFT JOIN res_partner c ON c.id = customer_id
WHERE date_order = DATE '2024-01-18' AND state NOT IN ('draft', 'cancel')
  AND up.name IN ('Farm Inputs & Equipment', 'Construction Materials and Equipment')
