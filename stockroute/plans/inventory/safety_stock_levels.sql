WITH daily AS (
    SELECT product_id, sum(product_uom_qty)::DOUBLE AS units FROM sale_order_line, sale_order o
    WHERE o.id = order_id AND state IN ('sale', 'progress', 'done') AND product_uom_qty > 0
      AND DATE '2024-01-19' - date_order BETWEEN 1 AND 56
    GROUP BY product_id, date_order
), demand AS (
    SELECT product_id, list_resize(list(units), 56, 0) AS days FROM daily GROUP BY ALL
), waits AS (
    SELECT l.product_id, min(write_date)::DATE - date_order::DATE AS wait
    FROM purchase_order_line l JOIN stock_move ON purchase_line_id = l.id AND state = 'done'
    WHERE order_state NOT IN ('draft', 'cancel')
    GROUP BY l.id, l.product_id, date_order HAVING wait >= 0 AND min(write_date) < TIMESTAMP '2024-01-19'
)
SELECT product_id, default_code AS product_code, list_avg(days) AS daily_demand, avg(wait) AS lead_days,
       1.6448536269514722 * sqrt(lead_days * list_var_pop(days) + daily_demand ^ 2 * var_pop(wait)) AS safety_stock,
       daily_demand * lead_days + safety_stock AS suggested_min,
       [r.product_min_qty FOR r IN orderpoints
        IF r.active AND r.product_min_qty + r.product_max_qty IS NOT NULL][1]::DOUBLE AS min_qty
FROM demand JOIN waits USING (product_id) JOIN product_product ON id = product_id
WHERE can_stock GROUP BY product_id, default_code, days, orderpoints
