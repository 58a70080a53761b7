SELECT tmpl_name AS product_name, product_qty::DOUBLE AS product_qty, qty_available::DOUBLE AS qty_available,
       pending_out::DOUBLE AS pending_out, qty_to_purchase::DOUBLE AS qty_to_purchase, category
FROM purchase_requisition_line JOIN product_product ON id = product_id
WHERE create_date >= TIMESTAMP '2024-01-19'
