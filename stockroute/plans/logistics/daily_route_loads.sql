WITH routes AS (SELECT id, list_filter(profiles, lambda p: p.route_id IS NOT NULL)[1] AS profile FROM res_partner),
planned AS (
    SELECT id, date_delivery AS day, true AS original FROM sale_order
    UNION ALL
    SELECT id, unnest(redelivery_dates), false FROM sale_order
), trips AS (
    SELECT id, day + if(isodow(day) = 7, 1, 0) AS load_date, bool_or(original) AS original
    FROM planned WHERE day IS NOT NULL GROUP BY ALL
)
SELECT load_date, profile.route_id, count(DISTINCT o.id) AS order_count,
       count(DISTINCT o.id) FILTER (NOT original) AS redelivery_count, count(DISTINCT partner_id) AS stop_count,
       coalesce(sum(product_uom_qty::DECIMAL(38, 3) * price_unit), 0)::DOUBLE AS sale_value,
       coalesce(sum(product_uom_qty::DECIMAL(38, 3) * weight), 0)::DOUBLE AS weight_kg
FROM sale_order o JOIN trips t ON t.id = o.id LEFT JOIN routes r ON r.id = partner_id
LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
WHERE state IN ('sale', 'progress', 'done')
GROUP BY ALL
