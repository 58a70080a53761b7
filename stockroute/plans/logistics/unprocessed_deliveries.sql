SELECT o.name AS order_name, l.name AS line_name, qty::DOUBLE AS qty, balance::DOUBLE AS balance, receipt_ref,
       date_sync, d.date_delivery
FROM ofs_delivery d, sale_order_line l, sale_order o
WHERE l.id = line_id AND o.id = order_id AND NOT processed
