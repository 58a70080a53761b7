WITH days AS (
    SELECT unnest(generate_series(DATE '2023-11-06', DATE '2024-01-28', INTERVAL 1 DAY))::DATE AS day
), load_confirmed_order_lines AS (
    WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
    SELECT o.id AS so_id, o.name AS so_name, o.state AS so_state, o.date_order, o.date_delivery, p.id AS product_id,
           p.default_code AS product_code, p.tmpl_name AS product_name, l.product_uom_qty::DOUBLE AS qty_ordered,
           u.id AS agent_id, u.name AS agent_name, c.id AS customer_id, c.name AS customer_name, f.route_id,
           f.route_name,
           l.id AS sol_id, (l.product_uom_qty::DECIMAL(38, 3) * l.price_unit)::DOUBLE AS sol_value,
           o.date_order AS date_report
    FROM sale_order_line l, sale_order o, product_product p, res_partner u, res_partner c, profiles f
    WHERE o.id = l.order_id AND p.id = l.product_id AND u.id = o.user_partner_id AND c.id = o.customer_id
      AND f.partner_id = o.partner_id AND f.route_id IS NOT NULL
      AND o.state IN ('sale', 'done') AND o.date_order BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY f.route_id, f.route_name) = 1
), load_requisition_vs_purchase AS (
    WITH asked AS (
        SELECT product_id, requisition_date::DATE AS date_report, uom_name, sum(product_qty) AS asked,
               sum(qty_to_purchase) AS needed, coalesce(sum(pending_in), 0) AS pending_in,
               coalesce(sum(pending_out), 0) AS pending_out, avg(qty_available)::DECIMAL(38, 10) AS stock
        FROM purchase_requisition_line
        WHERE uom_name IS NOT NULL AND requisition_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
        GROUP BY ALL
    ), bought AS (
        SELECT product_id, create_date::DATE AS date_report,
               sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS bought
        FROM purchase_order_line WHERE order_state = 'approved' GROUP BY ALL
    ), classed AS (
        SELECT *, coalesce(round(stock, 2), 0) AS qoh, coalesce(round(asked, 2), 0) AS qty_ordered,
               coalesce(round(bought, 2), 0) AS qty_purchased,
               CASE WHEN bought > 0 AND needed IS NOT NULL
                    THEN ['less purchased', 'purchased', 'more purchased'][sign(round(bought - needed, 2)) + 2]
                    WHEN round(coalesce(bought, 0) - coalesce(needed, 0), 2) <= 0 AND qoh >= qty_ordered
                    THEN 'purchase not required' ELSE 'not purchased' END AS state
        FROM asked LEFT JOIN bought USING (product_id, date_report)
    )
    SELECT product_id, p.default_code AS product_code, p.tmpl_name AS product_name, c.name AS product_categ_name,
           p.can_stock, qoh::DOUBLE AS qoh, uom_name, qty_ordered::DOUBLE AS qty_ordered,
           pending_out::DOUBLE AS pending_out_qty, pending_in::DOUBLE AS pending_in_qty,
           coalesce(needed, 0)::DOUBLE AS qty_2_purchase, qty_purchased::DOUBLE AS qty_purchased, state, date_report
    FROM classed, product_product p, product_category c
    WHERE p.id = product_id AND c.id = p.categ_id
    QUALIFY row_number() OVER (PARTITION BY product_id, date_report ORDER BY qoh, uom_name) = 1
), load_purchase_vs_inbound AS (
    WITH bought AS (
        SELECT partner_id, order_id, order_name, product_id, create_date::DATE AS date_report,
               sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS bought
        FROM purchase_order_line
        WHERE order_state = 'approved' AND uom_name IS NOT NULL
          AND create_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
        GROUP BY ALL
    ), arrived AS (
        SELECT product_id, date_report, sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS arrived
        FROM stock_move
        JOIN (SELECT DISTINCT order_id, date_planned::DATE AS date_report FROM purchase_order_line)
          ON order_id = purchase_id
        WHERE state = 'done' AND location_dest_id = 12 AND location_id <> 12
        GROUP BY ALL
    ), classed AS (
        SELECT *, coalesce(round(bought, 2), 0)::DOUBLE AS qty_purchased,
               coalesce(round(arrived, 2), 0)::DOUBLE AS qty_received,
               coalesce(['less received', 'received', 'more received'][sign(round(arrived - bought, 2)) + 2],
                        'not received') AS state
        FROM bought LEFT JOIN arrived USING (product_id, date_report)
    )
    SELECT s.id AS supplier_id, s.name AS supplier_name, order_id AS po_id, order_name AS po_name, p.id AS product_id,
           p.default_code AS product_code, p.tmpl_name AS product_name, qty_purchased, qty_received, state, date_report
    FROM classed j JOIN res_partner s ON s.id = j.partner_id LEFT JOIN product_product p ON p.id = j.product_id
    QUALIFY row_number() OVER (
        PARTITION BY s.id, p.id, date_report ORDER BY order_id, order_name, qty_purchased, qty_received, state) = 1
), load_available_vs_outbound AS (
    WITH seen AS (
        SELECT product_id, requisition_date::DATE AS date_report,
               date_report + if(isodow(date_report) = 6, 2, 1) AS date_delivery,
               coalesce(avg(qty_available), 0)::DECIMAL(30, 10) AS stock
        FROM purchase_requisition_line
        WHERE uom_name IS NOT NULL AND requisition_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
        GROUP BY product_id, date_report
    ), coming AS (
        SELECT product_id, scheduled_date::DATE AS date_report,
               sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS coming
        FROM stock_move WHERE state = 'done' AND location_dest_id = 12 AND location_id <> 12 GROUP BY ALL
    ), going AS (
        SELECT product_id, date_delivery, sum(product_uom_qty) AS going
        FROM sale_order_line, sale_order o WHERE o.id = order_id AND state IN ('progress', 'done') GROUP BY ALL
    )
    SELECT product_id, default_code AS product_code, tmpl_name AS product_name, round(stock, 2)::DOUBLE AS qoh,
           round(coalesce(coming, 0), 2)::DOUBLE AS qty_inbound,
           round(stock + coalesce(coming, 0), 2)::DOUBLE AS qty_available,
           round(coalesce(going, 0), 2)::DOUBLE AS qty_outbound, date_delivery, date_report
    FROM seen
    LEFT JOIN coming USING (product_id, date_report)
    LEFT JOIN going USING (product_id, date_delivery)
    JOIN product_product ON id = product_id
), load_delivery_manifest AS (
    WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
    SELECT o.id AS so_id, o.name AS so_name, o.state AS so_state, o.date_order, confirmation_date::DATE AS date_confirm,
           o.date_delivery, u.id AS agent_id, u.name AS agent_name, route_id, route_name, i.invoice_id,
           i.invoice_number,
           i.receipt_ref, i.invoice_state, i.date_invoice, p.id AS product_id, p.default_code AS product_code,
           p.tmpl_name AS product_name, i.quantity::DOUBLE AS qty_invoice, confirmation_date::DATE AS date_report
    FROM sale_order o, res_partner u, profiles f, sale_order_line l, account_invoice_line link, account_invoice_line i,
         product_product p
    WHERE u.id = o.user_partner_id AND f.partner_id = u.id AND route_id IS NOT NULL
      AND l.order_id = o.id AND link.sale_line_id = l.id AND i.invoice_id = link.invoice_id AND p.id = i.product_id
      AND o.state IN ('progress', 'done') AND confirmation_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
      AND o.date_delivery = confirmation_date::DATE + if(isodow(confirmation_date) = 6, 2, 1)
    QUALIFY row_number() OVER (PARTITION BY o.id, p.id ORDER BY route_id, route_name, i.invoice_id, i.invoice_number,
                               i.receipt_ref, i.invoice_state, i.date_invoice, i.quantity) = 1
), load_delivery_returns AS (
    SELECT o.id AS so_id, o.name AS so_name, a.id AS agent_id, a.name AS agent_name, return_code AS return_no,
           product_id,
           default_code AS product_code, tmpl_name AS product_name,
           product_returned_quantity::DOUBLE AS product_returned_quantity,
           (r.product_returned_quantity::DECIMAL(38, 3) * unit_sale_price)::DOUBLE AS product_return_value,
           reason_code AS claim_origine, r.create_date AS date_create, return_date::DATE AS date_report
    FROM product_return_line r, sale_order o, res_partner a, product_product p
    WHERE o.id = try_cast(regexp_extract(split_part(order_ref, ',', 2), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
      AND a.id = r.partner_id AND p.id = product_id AND reason_code IS NOT NULL
      AND return_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
    QUALIFY row_number() OVER (PARTITION BY o.id, p.id, date_report ORDER BY a.id, return_code,
                               product_returned_quantity, product_return_value, reason_code, r.create_date) = 1
), load_stock_history AS (
    WITH asked AS (
        SELECT product_id, requisition_date::DATE AS date_report, qty_available::DOUBLE AS qty_on_hand,
               round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 1)::DOUBLE AS qty_ordered
        FROM purchase_requisition_line
        WHERE uom_name IS NOT NULL AND requisition_date::DATE BETWEEN DATE '2023-11-06' AND DATE '2024-01-28'
        QUALIFY row_number() OVER (PARTITION BY product_id, date_report ORDER BY qty_on_hand, qty_ordered) = 1
    )
    SELECT a.product_id, p.default_code AS product_code, p.tmpl_name AS product_name, qty_on_hand, qty_ordered,
           coalesce(round((sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12))
                / 26)::DECIMAL(38, 12), 1), 0)::DOUBLE
               AS avg_4_wk_sale,
           date_report
    FROM asked a, product_product p, stock_move m
    WHERE p.id = a.product_id AND m.product_id = a.product_id
      AND state = 'done' AND uom_name IS NOT NULL AND location_id = 12 AND location_dest_id <> 12
      AND write_date::DATE >= date_report - 30
    GROUP BY ALL
)
SELECT 'load_confirmed_order_lines' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(qty_ordered), 0) AS measure_total
FROM days LEFT JOIN load_confirmed_order_lines s ON s.date_report = day GROUP BY day
UNION ALL
SELECT 'load_requisition_vs_purchase' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(qty_purchased), 0) AS measure_total
FROM days LEFT JOIN load_requisition_vs_purchase s ON s.date_report = day GROUP BY day
UNION ALL
SELECT 'load_purchase_vs_inbound' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(qty_received), 0) AS measure_total
FROM days LEFT JOIN load_purchase_vs_inbound s ON s.date_report = day GROUP BY day
UNION ALL
SELECT 'load_available_vs_outbound' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(qty_outbound), 0) AS measure_total
FROM days LEFT JOIN load_available_vs_outbound s ON s.date_report = day GROUP BY day
UNION ALL
SELECT 'load_delivery_manifest' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(qty_invoice), 0) AS measure_total
FROM days LEFT JOIN load_delivery_manifest s ON s.date_report = day GROUP BY day
UNION ALL
SELECT 'load_delivery_returns' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(product_returned_quantity), 0) AS measure_total
FROM days LEFT JOIN load_delivery_returns s ON s.date_report = day GROUP BY day
UNION ALL
SELECT 'load_stock_history' AS snapshot, day AS date_report, count(s.date_report) AS stored_rows,
       coalesce(sum(avg_4_wk_sale), 0) AS measure_total
FROM days LEFT JOIN load_stock_history s ON s.date_report = day GROUP BY day
