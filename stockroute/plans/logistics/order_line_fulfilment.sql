WITH totals AS (
    SELECT l.id, order_id, product_id, coalesce(product_uom_qty, 0) AS asked,
           (SELECT coalesce(sum(qty), 0) FROM (SELECT DISTINCT * FROM ofs_delivery) WHERE line_id = l.id) AS brought,
           (SELECT coalesce(sum(CASE invoice_type WHEN 'out_invoice' THEN quantity
                WHEN 'out_refund' THEN -quantity END), 0)
            FROM account_invoice_line WHERE sale_line_id = l.id AND invoice_state IN ('open', 'paid')) AS billed
    FROM sale_order_line l, sale_order o WHERE o.id = order_id AND state IN ('sale', 'progress', 'done')
)
SELECT id AS line_id, order_id, product_id, asked::DOUBLE AS ordered, brought::DOUBLE AS delivered,
       billed::DOUBLE AS invoiced, (brought - billed)::DOUBLE AS uninvoiced,
       CASE WHEN brought = asked THEN 'full' WHEN brought = 0 THEN 'none' WHEN brought < asked THEN 'short'
            ELSE 'over' END AS status
FROM totals
