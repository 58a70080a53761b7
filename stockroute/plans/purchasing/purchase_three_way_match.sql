WITH totals AS (
    SELECT id AS purchase_line_id, order_id, product_id,
           coalesce(round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 2), 0)::DOUBLE AS ordered,
           (SELECT coalesce(round(sum((m.product_qty / nullif(m.uom_factor, 0))::DECIMAL(38, 12)), 2), 0)
            FROM stock_move m WHERE m.purchase_line_id = l.id AND state = 'done')::DOUBLE AS received,
           (SELECT coalesce(round(sum((i.quantity / nullif(i.uom_factor, 0))::DECIMAL(38, 12)), 2), 0)
            FROM account_invoice_line i WHERE i.purchase_line_id = l.id AND invoice_type = 'in_invoice'
              AND invoice_state IN ('open', 'paid'))::DOUBLE AS billed
    FROM purchase_order_line l WHERE order_state NOT IN ('draft', 'cancel')
)
SELECT *, CASE WHEN billed > received THEN 'overbilled' WHEN billed < received THEN 'underbilled'
               WHEN received = ordered THEN 'matched' WHEN received = 0 THEN 'open'
               WHEN received < ordered THEN 'short' ELSE 'over' END AS status
FROM totals
