WITH sold AS (
    SELECT product_id, sum(product_uom_qty::DECIMAL(38, 3) * price_unit) AS worth FROM sale_order_line, sale_order o
    WHERE o.id = order_id AND state IN ('sale', 'progress', 'done') AND product_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(worth) OVER best_first AS so_far,
           sum(worth) OVER () AS whole
    FROM sold WHERE worth > 0 WINDOW best_first AS (ORDER BY worth DESC, product_id)
)
SELECT product_id, worth::DOUBLE AS sale_value, sales_rank, so_far / whole AS cumulative_share,
       CASE WHEN so_far - worth < 0.8 * whole THEN 'A'
            WHEN so_far - worth < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
