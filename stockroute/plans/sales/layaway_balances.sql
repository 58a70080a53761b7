WITH layaways AS (
    SELECT partner_id, date_order, amount_total,
           [p FOR p IN payments IF p.amount IS NOT NULL AND p.payment_date <= DATE '2024-01-19'] AS counted
    FROM sale_order WHERE state IN ('sale', 'progress', 'done') AND islayaway AND date_order <= DATE '2024-01-19'
), standing AS (
    SELECT *, coalesce(list_sum([p.amount FOR p IN counted]), 0) AS received,
           DATE '2024-01-19' - greatest(date_order, list_max([p.payment_date FOR p IN counted])) > 30 AS stale
    FROM layaways
)
SELECT partner_id AS agent_id, count(*) AS open_orders, sum(received)::DOUBLE AS paid,
       sum(amount_total - received)::DOUBLE AS outstanding,
       sum(if(stale, amount_total - received, 0))::DOUBLE AS stale_outstanding, min(date_order) AS oldest_order
FROM standing WHERE amount_total > received GROUP BY ALL
