SELECT tmpl_code, tmpl_name, up.name AS parent_category, leaf.name AS category,
       sum(product_uom_qty)::DOUBLE AS qty_pending
FROM sale_order o
LEFT JOIN sale_order_line l ON order_id = o.id LEFT JOIN product_product p ON p.id = product_id
LEFT JOIN product_category leaf ON leaf.id = categ_id LEFT JOIN product_category up ON up.id = leaf.parent_id
WHERE state = 'progress' AND date_delivery > DATE '2024-01-19'
GROUP BY ALL
