WITH days AS (
    SELECT o.date_order AS date_report, count(*) AS offered, coalesce(sum(l.product_uom_qty), 0)::DOUBLE AS qty_ordered
    FROM sale_order_line l, sale_order o, product_product p, res_partner u, res_partner c, res_partner a
    WHERE o.id = l.order_id AND p.id = l.product_id AND u.id = o.user_partner_id AND c.id = o.customer_id
      AND a.id = o.partner_id AND len([f FOR f IN a.profiles IF f.route_id IS NOT NULL]) > 0
      AND o.state IN ('sale', 'done')
    GROUP BY ALL
), loads (load_name, first_day, last_day) AS (
    VALUES ('A', DATE '2023-11-06', DATE '2023-12-31'), ('B', DATE '2023-12-18', DATE '2024-01-18'),
           ('C', DATE '2024-01-19', DATE '2024-01-28')
)
SELECT load_name, date_report, offered,
       if(load_name = min(load_name) OVER (PARTITION BY date_report), offered, 0) AS inserted,
       offered - inserted AS duplicates, offered AS visible_rows, qty_ordered
FROM days JOIN loads ON date_report BETWEEN first_day AND last_day
