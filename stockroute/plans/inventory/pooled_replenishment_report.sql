WITH moves AS (
    SELECT product_id, location_id IN (12, 61) AS from_store, location_dest_id IN (12, 61) AS to_store,
           (product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12) AS units
    FROM stock_move WHERE state = 'done' AND uom_name IS NOT NULL AND write_date < DATE '2024-01-20'
), came AS (
    SELECT product_id, sum(units) AS came FROM moves WHERE to_store > from_store GROUP BY ALL
), went AS (
    SELECT product_id, sum(units) AS went FROM moves WHERE from_store > to_store GROUP BY ALL
), sold AS (
    SELECT product_id, sum(quantity) AS sold FROM account_invoice_line
    WHERE invoice_state <> 'cancel' AND starts_with(invoice_number, 'SAJ') AND date_invoice >= DATE '2024-01-19' - 30
      AND date_invoice <= DATE '2024-01-19' AND isodow(date_invoice) <> 7
    GROUP BY ALL
), rules AS (
    SELECT id AS product_id, tmpl_name, tmpl_code, categ_id, unnest(orderpoints) AS rule
    FROM product_product WHERE can_stock
), merged AS (
    SELECT tmpl_name, tmpl_code, up.name AS parent_category, c.name AS category, came, went, sold,
           rule.product_min_qty AS low, rule.product_max_qty AS high,
           round(coalesce(came, 0) - coalesce(went, 0), 1) AS stock, max(date_order) AS last_ordered
    FROM rules
    LEFT JOIN came USING (product_id) LEFT JOIN went USING (product_id) LEFT JOIN sold USING (product_id)
    LEFT JOIN (FROM purchase_order_line WHERE date_order < DATE '2024-01-20') USING (product_id)
    LEFT JOIN product_category c ON c.id = categ_id LEFT JOIN product_category up ON up.id = c.parent_id
    WHERE rule.active
    GROUP BY ALL
)
SELECT tmpl_name, tmpl_code, parent_category, category, stock::DOUBLE AS qoh, low::DOUBLE AS min_qty,
       high::DOUBLE AS max_qty, sold / 27 AS daily_sales, last_ordered,
       round((stock * 27 / nullif(sold, 0))::DECIMAL(38, 9), 2)::DOUBLE AS cover_days,
       CASE WHEN stock >= high THEN 'Over Max' WHEN low <= stock AND stock < high THEN 'Within Min/Max'
            WHEN stock < low THEN 'Under Min' END AS band
FROM merged
