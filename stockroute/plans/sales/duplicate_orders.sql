WITH baskets AS (
    SELECT order_id, count(*) AS line_count,
           list({'product': product_id, 'qty': product_uom_qty} ORDER BY product_id, product_uom_qty) AS basket
    FROM sale_order_line GROUP BY ALL
)
SELECT order_id, min(id) OVER (PARTITION BY customer_id, date_order, basket) AS original_order_id, customer_id,
       date_order, line_count, amount_total::DOUBLE AS amount_total
FROM sale_order JOIN baskets ON order_id = id
WHERE customer_id IS NOT NULL AND date_order IS NOT NULL AND state NOT IN ('cancel', 'rejected')
QUALIFY id > original_order_id
