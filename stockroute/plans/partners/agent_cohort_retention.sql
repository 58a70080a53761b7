WITH weekly AS (
    SELECT partner_id, date_trunc('week', date_order)::DATE AS week,
           min(week) OVER (PARTITION BY partner_id) AS cohort_week
    FROM sale_order WHERE state IN ('sale', 'progress', 'done') AND partner_id IS NOT NULL AND date_order IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT partner_id) AS cohort_size FROM weekly GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(DISTINCT partner_id) AS active_agents, count(*) AS order_count, active_agents / cohort_size AS retention
FROM weekly JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
