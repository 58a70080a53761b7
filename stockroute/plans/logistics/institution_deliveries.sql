SELECT a.name AS institution, count(*) AS order_count, create_date::DATE AS date_created, date_delivery
FROM sale_order, res_partner a
WHERE a.id = partner_id AND is_agent AND contains(a.name, '-') AND date_delivery - DATE '2024-01-19' IN (1, 2)
GROUP BY a.id, a.name, date_created, date_delivery
