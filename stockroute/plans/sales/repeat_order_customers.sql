SELECT c.name AS customer_name, c.phone AS customer_phone, a.name AS agent_name, a.phone AS agent_phone,
       s.name AS associate_name, o.name AS order_name, tmpl_code, tmpl_name, list_price::DOUBLE AS list_price,
       product_uom_qty::DOUBLE AS qty, amount_total::DOUBLE AS amount_total, date_order, date_delivery
FROM (
    SELECT * FROM sale_order WHERE confirmation_date::DATE = DATE '2024-01-19' AND customer_id IS NOT NULL
    QUALIFY count(*) FILTER (confirmation_date = TIMESTAMP '2024-01-19') OVER (PARTITION BY customer_id) >= 2
) o
LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
LEFT JOIN res_partner a ON a.id = o.partner_id LEFT JOIN res_partner c ON c.id = customer_id
LEFT JOIN res_partner s ON s.id = a.sale_associate_id
