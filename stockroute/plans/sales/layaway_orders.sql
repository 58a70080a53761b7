SELECT o.id AS order_id, o.name AS order_name, u.id AS agent_id, u.name AS agent_name, customer_id,
       c.name AS customer_name, s.name AS salesperson, date_order, confirmation_date::DATE AS date_confirmed,
       date_delivery, amount_total::DOUBLE AS amount_total,
       coalesce(list_sum([payment.amount FOR payment IN payments]), 0)::DOUBLE AS prepayments
FROM sale_order o
JOIN res_partner u ON u.id = user_partner_id JOIN res_partner c ON c.id = customer_id
LEFT JOIN res_partner s ON s.id = o.sale_associate_id
WHERE state = 'sale' AND islayaway AND confirmation_date::DATE = DATE '2024-01-19'
  AND o.id IN (SELECT order_id FROM sale_order_line)
