SELECT line_id, date_sync, id AS invoice_line_id, invoice_id, create_date AS invoiced_at
FROM (SELECT DISTINCT line_id, date_sync FROM ofs_delivery WHERE line_id IS NOT NULL AND date_sync IS NOT NULL)
LEFT JOIN (FROM account_invoice_line WHERE invoice_type = 'out_invoice' AND invoice_state IN ('open', 'paid'))
  ON sale_line_id = line_id AND create_date BETWEEN date_sync - INTERVAL 168 HOUR AND date_sync + INTERVAL 168 HOUR
