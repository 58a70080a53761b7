WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT o.id AS so_id, o.name AS so_name, o.state AS so_state, o.date_order, o.date_delivery, p.id AS product_id,
       p.default_code AS product_code, p.tmpl_name AS product_name, l.product_uom_qty::DOUBLE AS qty_ordered,
       u.id AS agent_id, u.name AS agent_name, c.id AS customer_id, c.name AS customer_name, f.route_id, f.route_name,
       l.id AS sol_id, (l.product_uom_qty::DECIMAL(38, 3) * l.price_unit)::DOUBLE AS sol_value,
       o.date_order AS date_report
FROM sale_order_line l, sale_order o, product_product p, res_partner u, res_partner c, profiles f
WHERE o.id = l.order_id AND p.id = l.product_id AND u.id = o.user_partner_id AND c.id = o.customer_id
  AND f.partner_id = o.partner_id AND f.route_id IS NOT NULL
  AND o.state IN ('sale', 'done') AND o.date_order = DATE '2024-01-19'
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY f.route_id, f.route_name) = 1
