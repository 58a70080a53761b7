WITH classed AS (
    SELECT o.id, o.name, partner_id, state, amount_total, date_order, count(l.id) AS line_count,
           CASE WHEN count(l.id) = 0 THEN 'no lines' WHEN partner_id IS NULL THEN 'no agent'
                WHEN bool_or(coalesce(product_id IS NULL OR product_uom_qty <= 0 OR price_unit < 0, true))
                THEN 'line without product, quantity or price'
                WHEN coalesce(date_delivery < date_order, true) THEN 'no usable delivery date' END AS hold_reason
    FROM sale_order o LEFT JOIN sale_order_line l ON order_id = o.id
    WHERE state IN ('draft', 'sent') AND date_order = DATE '2024-01-19'
    GROUP BY o.id, o.name, partner_id, state, amount_total, date_order, date_delivery
)
SELECT id AS order_id, name AS order_name, partner_id AS agent_id, state AS previous_state,
       if(hold_reason IS NULL, 'sale', state) AS state,
       if(hold_reason IS NULL, date_order::TIMESTAMP, NULL) AS confirmation_date, line_count,
       amount_total::DOUBLE AS amount_total, hold_reason, date_order AS date_report
FROM classed
