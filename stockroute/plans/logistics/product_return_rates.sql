WITH sold AS (
    SELECT product_id, sum(product_uom_qty)::DOUBLE AS qty_sold FROM sale_order_line, sale_order o
    WHERE o.id = order_id AND state IN ('sale', 'progress', 'done') AND product_id IS NOT NULL AND product_uom_qty > 0
    GROUP BY ALL
), reasons AS (
    SELECT product_id, reason_code, sum(product_returned_quantity) AS units,
           sum(product_returned_quantity::DECIMAL(38, 3) * unit_sale_price) AS worth
    FROM (SELECT DISTINCT * FROM product_return_line WHERE product_returned_quantity > 0) GROUP BY ALL
)
SELECT product_id, qty_sold, coalesce(sum(units), 0)::DOUBLE AS qty_returned,
       coalesce(sum(worth), 0)::DOUBLE AS return_value, qty_returned / qty_sold AS return_rate,
       first(reason_code ORDER BY units DESC, reason_code) FILTER (reason_code IS NOT NULL) AS main_reason
FROM sold LEFT JOIN reasons USING (product_id) GROUP BY product_id, qty_sold
