SELECT warehouse_name, s.name AS supplier_name, order_name, date_order, date_planned, default_code AS product_code,
       tmpl_name AS product_name, product_qty::DOUBLE AS qty_ordered
FROM purchase_order_line LEFT JOIN res_partner s ON s.id = partner_id LEFT JOIN product_product p ON p.id = product_id
WHERE date_order > TIMESTAMP '2024-01-19' AND order_state NOT IN ('draft', 'cancel')
