WITH routes AS (SELECT id, list_filter(profiles, lambda p: p.route_id IS NOT NULL)[1] AS profile FROM res_partner),
arrivals AS (
    SELECT order_id, max(date_delivery) AS arrived FROM ofs_delivery JOIN sale_order_line ON id = line_id GROUP BY ALL
), came_back AS (
    SELECT try_cast(regexp_extract(split_part(order_ref, ',', 2), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    FROM product_return_line
)
SELECT profile.route_id, date_trunc('week', date_delivery)::DATE AS week_start, count(*) AS order_count,
       count(arrived) AS delivered, count(*) FILTER (arrived <= date_delivery) AS on_time,
       count(*) FILTER (list_count(redelivery_dates) > 0) AS rescheduled,
       count(*) FILTER (o.id IN (FROM came_back)) AS returned
FROM sale_order o LEFT JOIN routes r ON r.id = partner_id LEFT JOIN arrivals ON order_id = o.id
WHERE state IN ('sale', 'progress', 'done') AND date_delivery IS NOT NULL
GROUP BY 1, 2
