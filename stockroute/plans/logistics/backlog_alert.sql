SELECT count(*) AS backlog, 400::BIGINT AS threshold, count(*) > 400 AS alert,
       CASE WHEN count(*) > 400
            THEN count(*) || ' delivered order lines are waiting to be invoiced. Please check the invoicing run.'
       END AS message
FROM ofs_delivery d, sale_order_line l, sale_order o
WHERE l.id = line_id AND o.id = order_id AND NOT processed
