WITH bills AS (
    SELECT *, round(price_unit::DECIMAL(38, 2) * uom_factor, 2) AS cost,
           quantile_disc(cost, 0.5) OVER (PARTITION BY product_id) AS usual
    FROM account_invoice_line
    WHERE invoice_type = 'in_invoice' AND invoice_state IN ('open', 'paid') AND product_id IS NOT NULL AND cost > 0
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 3
)
SELECT b.id AS invoice_line_id, invoice_number, partner_id AS supplier_id, b.product_id, cost::DOUBLE AS unit_cost,
       usual::DOUBLE AS usual_cost,
       ((cost - usual) * round((b.quantity / nullif(b.uom_factor, 0))::DECIMAL(38, 12), 3))::DOUBLE AS overcharge
FROM bills b LEFT JOIN purchase_order_line l ON l.id = purchase_line_id
WHERE cost >= 3 * usual OR 3 * cost <= usual
