WITH routes AS (SELECT id, list_filter(profiles, lambda p: p.route_id IS NOT NULL)[1] AS profile FROM res_partner),
checked(check_name, failed) AS (
    SELECT 'line_without_order', NOT EXISTS (FROM sale_order o WHERE o.id = order_id) FROM sale_order_line
    UNION ALL
    SELECT 'line_without_product', NOT EXISTS (FROM product_product p WHERE p.id = product_id) FROM sale_order_line
    UNION ALL
    SELECT 'order_without_lines', NOT EXISTS (FROM sale_order_line WHERE order_id = o.id) FROM sale_order o
    UNION ALL
    SELECT 'order_without_route', profile IS NULL FROM sale_order LEFT JOIN routes r ON r.id = partner_id
    UNION ALL
    SELECT 'several_profiles', len(profiles) > 1 FROM res_partner
    UNION ALL
    SELECT 'shared_product_code', count(default_code) OVER (PARTITION BY default_code) > 1 FROM product_product
    UNION ALL
    SELECT 'unusable_unit', coalesce(uom_factor, 0) = 0 FROM stock_move
    UNION ALL
    SELECT 'bad_order_reference', o.id IS NULL
    FROM product_return_line LEFT JOIN sale_order o
      ON o.id = try_cast(regexp_extract(split_part(order_ref, ',', 2), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    UNION ALL
    SELECT 'repeated_delivery',
           row_number() OVER (PARTITION BY line_id, qty, balance, receipt_ref, date_sync, date_delivery, processed) > 1
    FROM ofs_delivery
), checks AS (
    SELECT unnest(['line_without_order', 'line_without_product', 'order_without_lines', 'order_without_route',
                   'several_profiles', 'shared_product_code', 'unusable_unit', 'bad_order_reference',
                   'repeated_delivery']) AS check_name
)
SELECT check_name, count(checked.check_name) AS total_rows, count(*) FILTER (failed) AS failed_rows
FROM checks LEFT JOIN checked USING (check_name) GROUP BY ALL
