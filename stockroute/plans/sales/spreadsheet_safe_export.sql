SELECT l.id AS line_id, o.name AS order_name,
       '''' || replace(strftime(create_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS created_text,
       l.name AS line_name, product_uom_qty::DOUBLE AS qty, price_unit::DOUBLE AS price_unit
FROM sale_order_line l LEFT JOIN sale_order o ON o.id = order_id
