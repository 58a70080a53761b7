WITH RECURSIVE above(category_id, ancestor_id) AS (
    SELECT id, id FROM product_category
    UNION
    SELECT category_id, up.id FROM above, product_category c, product_category up
    WHERE c.id = ancestor_id AND up.id = c.parent_id
), sold AS (
    SELECT product_id, sum(product_uom_qty::DECIMAL(38, 3) * price_unit) AS worth FROM sale_order_line, sale_order o
    WHERE o.id = order_id AND state IN ('sale', 'progress', 'done') AND product_id IS NOT NULL GROUP BY ALL
)
SELECT c.id AS category_id, c.name AS category_name,
       (SELECT count(*) - 1 FROM above a WHERE a.category_id = c.id)::INTEGER AS depth, count(p.id) AS product_count,
       coalesce(sum(worth) FILTER (categ_id = c.id), 0)::DOUBLE AS own_value,
       coalesce(sum(worth), 0)::DOUBLE AS subtree_value
FROM product_category c JOIN above ON ancestor_id = c.id
LEFT JOIN product_product p ON categ_id = above.category_id LEFT JOIN sold ON product_id = p.id
GROUP BY c.id, c.name
