WITH paced AS (
    SELECT *, create_date >= lag(create_date) OVER (PARTITION BY customer_id ORDER BY create_date) + INTERVAL 60 MINUTE
                  AS after_pause
    FROM sale_order WHERE customer_id IS NOT NULL AND create_date IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY create_date) AS burst FROM paced
)
SELECT customer_id, min(create_date) AS first_at, max(create_date) AS last_at, count(*) AS order_count,
       coalesce(sum(amount_total), 0)::DOUBLE AS amount_total
FROM bursts GROUP BY customer_id, burst HAVING count(*) >= 2
