WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT date_delivery, a.id AS agent_id, a.name AS agent_name, location_name, product_uom_qty::DOUBLE AS qty,
       default_code AS product_code, l.name AS line_name, weight::DOUBLE AS unit_weight, tag, a.phone AS agent_phone,
       latitude, longitude, o.name AS order_name, route_name, leaf.name AS category
FROM sale_order o LEFT JOIN profiles USING (partner_id)
JOIN (SELECT id, name, phone, unnest(tags) AS tag FROM res_partner) a ON a.id = o.partner_id
LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
LEFT JOIN product_category leaf ON leaf.id = categ_id
WHERE state IN ('sale', 'done')
  AND (tag = 'Institution' AND date_delivery = DATE '2024-01-22'
       OR tag IN ('Vendor', 'TBCs') AND date_delivery = DATE '2024-01-20')
