WITH reports AS (
    SELECT processed, date_trunc('hour', date_sync) - to_hours(unnest(range(6))) AS window_start
    FROM ofs_delivery, sale_order_line l, sale_order o
    WHERE l.id = line_id AND o.id = order_id AND date_sync IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS report_count,
       count(*) FILTER (NOT processed) AS unprocessed, unprocessed / report_count AS unprocessed_share
FROM reports GROUP BY window_start
