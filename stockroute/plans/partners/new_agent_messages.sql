WITH recruits AS (
    SELECT partner_id, min(greatest(date_recruited, create_date::DATE)) AS send_date
    FROM agent_recruitment WHERE date_recruited IS NOT NULL AND create_date IS NOT NULL
    GROUP BY partner_id
), counted AS (
    SELECT *, (SELECT count(*) FROM sale_order WHERE partner_id = r.partner_id AND date_order < send_date) AS orders
    FROM recruits r
)
SELECT id AS agent_id, name AS agent_name, phone AS agent_phone, send_date, orders AS order_count,
       format('Welcome, {}! We look forward to your {} order.', coalesce(name, 'agent'),
              if(orders = 0, 'first', 'next')) AS message
FROM counted JOIN res_partner ON id = partner_id
WHERE is_agent AND send_date BETWEEN DATE '2023-11-06' AND DATE '2024-01-28' AND orders <= 3
