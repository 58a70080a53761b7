WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner),
lines AS (
    SELECT state, date_delivery, o.name AS order_name, default_code AS product_code, tmpl_name AS product_name,
           list_price::DOUBLE AS list_price, product_uom_qty::DOUBLE AS qty, amount_total::DOUBLE AS amount_total,
           a.name AS agent_name, a.phone AS agent_phone, c.phone AS customer_phone, s.name AS associate_name, route_name
    FROM sale_order o LEFT JOIN profiles USING (partner_id)
    LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
    LEFT JOIN res_partner a ON a.id = o.partner_id LEFT JOIN res_partner c ON c.id = customer_id
    LEFT JOIN res_partner s ON s.id = o.sale_associate_id
    WHERE date_order = DATE '2024-01-18' AND state IN ('draft', 'sale')
)
SELECT state, 'High Value Orders' AS section, * EXCLUDE (state) FROM lines WHERE amount_total > 10000
UNION ALL
SELECT state, 'High Value Products', * EXCLUDE (state) FROM lines WHERE list_price > 6000
