WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT date_order, date_delivery, a.name AS agent_name, a.phone AS agent_phone, s.name AS associate_name,
       o.name AS order_name, l.name AS line_name, product_uom_qty::DOUBLE AS qty, price_unit::DOUBLE AS price_unit,
       (product_uom_qty::DECIMAL(38, 3) * price_unit)::DOUBLE AS sale_value, route_name
FROM (SELECT * FROM sale_order WHERE partner_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY partner_id) <= 3) o
LEFT JOIN profiles USING (partner_id)
LEFT JOIN sale_order_line l ON order_id = o.id
LEFT JOIN res_partner a ON a.id = o.partner_id LEFT JOIN res_partner s ON s.id = a.sale_associate_id
WHERE date_delivery = DATE '2024-01-20'
