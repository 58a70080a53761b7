WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM sale_order_line, sale_order o
    WHERE o.id = order_id AND state IN ('sale', 'progress', 'done') AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, a.orders AS orders_a,
       b.orders AS orders_b, count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
