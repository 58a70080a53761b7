WITH lines AS (
    SELECT l.id, partner_id, date_order::DATE AS ordered_on, date_planned::DATE AS due_on,
           (l.product_qty / nullif(l.uom_factor, 0))::DECIMAL(38, 12) AS ordered,
           coalesce(sum((m.product_qty / nullif(m.uom_factor, 0))::DECIMAL(38, 12)), 0) AS received,
           min(write_date)::DATE AS arrival
    FROM purchase_order_line l LEFT JOIN stock_move m ON purchase_line_id = l.id AND state = 'done'
    WHERE order_state NOT IN ('draft', 'cancel')
    GROUP BY ALL
)
SELECT s.id AS supplier_id, s.name AS supplier_name, count(*) AS line_count, count(arrival) AS arrived_lines,
       count(*) FILTER (arrival <= due_on) AS on_time_lines, sum(least(received, ordered)) / sum(ordered) AS fill_rate,
       median(arrival - ordered_on) AS median_lead_days
FROM lines JOIN res_partner s ON s.id = partner_id WHERE ordered > 0 GROUP BY ALL
