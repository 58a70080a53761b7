SELECT 'sale_order' AS table_name, count(*) AS row_count FROM sale_order
UNION ALL SELECT 'sale_order_line', count(*) FROM sale_order_line
UNION ALL SELECT 'res_partner', count(*) FROM res_partner
UNION ALL SELECT 'product_product', count(*) FROM product_product
UNION ALL SELECT 'product_category', count(*) FROM product_category
UNION ALL SELECT 'purchase_requisition_line', count(*) FROM purchase_requisition_line
UNION ALL SELECT 'purchase_order_line', count(*) FROM purchase_order_line
UNION ALL SELECT 'stock_move', count(*) FROM stock_move
UNION ALL SELECT 'account_invoice_line', count(*) FROM account_invoice_line
UNION ALL SELECT 'product_return_line', count(*) FROM product_return_line
UNION ALL SELECT 'ofs_delivery', count(*) FROM ofs_delivery
UNION ALL SELECT 'auditlog_log', count(*) FROM auditlog_log
