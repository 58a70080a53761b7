WITH ledger AS (
    SELECT id, product_id, write_date, purchase_line_id, sale_id, location_dest_id IN (12, 61) AS inward,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units > 0
), laid_out AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id, inward ORDER BY write_date, id) AS upper,
           upper - units AS lower, sum(if(inward, units, 0)) OVER (PARTITION BY product_id) AS received
    FROM ledger
), taken AS (
    SELECT o.id AS out_move_id, i.id AS in_move_id, least(o.upper, i.upper) - greatest(o.lower, i.lower) AS qty
    FROM laid_out o JOIN laid_out i ON i.product_id = o.product_id AND i.lower < o.upper AND o.lower < i.upper
    WHERE i.inward AND NOT o.inward
    UNION ALL
    SELECT id, NULL, least(units, upper - received) FROM laid_out WHERE NOT inward AND upper > received
)
SELECT out_move_id, in_move_id, o.product_id, qty::DOUBLE AS qty, o.write_date::DATE AS shipped_on,
       p.order_id AS purchase_order_id, p.partner_id AS supplier_id, s.id AS sale_order_id, s.partner_id AS agent_id,
       s.customer_id
FROM taken
JOIN ledger o ON o.id = out_move_id
LEFT JOIN ledger i ON i.id = in_move_id
LEFT JOIN purchase_order_line p ON p.id = i.purchase_line_id
LEFT JOIN sale_order s ON s.id = o.sale_id
