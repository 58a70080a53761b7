WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner),
due AS (
    SELECT o.name AS order_name, date_order, confirmation_date::DATE AS date_confirmed, date_delivery,
           default_code AS product_code, tmpl_name AS product_name, coalesce(sum(product_uom_qty), 0)::DOUBLE AS qty,
           a.name AS agent_name, c.name AS customer_name, route_id,
           coalesce(sum(product_uom_qty::DECIMAL(38, 3) * price_unit), 0)::DOUBLE AS sale_value,
           leaf.name AS category, up.name AS parent_category, coalesce(sum(weight), 0)::DOUBLE AS weight, route_name,
           latitude, longitude, region_name, a.id AS agent_id, location_id, location_name, [o.id, p.id] AS grain
    FROM sale_order o LEFT JOIN profiles USING (partner_id)
    LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
    LEFT JOIN product_category leaf ON leaf.id = categ_id LEFT JOIN product_category up ON up.id = leaf.parent_id
    LEFT JOIN res_partner a ON a.id = o.partner_id LEFT JOIN res_partner c ON c.id = customer_id
    WHERE state = 'sale' AND date_delivery = DATE '2024-01-20'
    GROUP BY ALL
)
SELECT * EXCLUDE (grain) FROM due
