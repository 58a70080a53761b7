SELECT warehouse_name, s.name AS supplier_name, order_name, date_order, date_planned, tmpl_code, tmpl_name,
       l.product_qty::DOUBLE AS qty_ordered, m.product_qty::DOUBLE AS qty_received
FROM purchase_order_line l
JOIN stock_move m ON purchase_line_id = l.id AND state = 'done'
LEFT JOIN res_partner s ON s.id = partner_id LEFT JOIN product_product p ON p.id = l.product_id
WHERE date_order = TIMESTAMP '2024-01-19' AND order_state NOT IN ('draft', 'cancel')
