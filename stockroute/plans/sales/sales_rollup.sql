WITH routes AS (SELECT id, list_filter(profiles, lambda p: p.route_id IS NOT NULL)[1] AS profile FROM res_partner),
lines AS (
    SELECT profile.region_name, profile.route_id, up.name AS parent_category, order_id, customer_id,
           product_uom_qty::DECIMAL(38, 3) * price_unit AS worth
    FROM sale_order_line JOIN sale_order o ON o.id = order_id
    LEFT JOIN routes r ON r.id = partner_id LEFT JOIN product_product p ON p.id = product_id
    LEFT JOIN product_category leaf ON leaf.id = categ_id LEFT JOIN product_category up ON up.id = leaf.parent_id
    WHERE state IN ('sale', 'progress', 'done')
)
SELECT (3 - bit_count(grouping(region_name, route_id, parent_category)))::INTEGER AS rollup_level,
       region_name, route_id, parent_category, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(worth), 0)::DOUBLE AS sale_value
FROM lines GROUP BY ROLLUP (region_name, route_id, parent_category)
