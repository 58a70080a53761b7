WITH seen AS (
    SELECT product_id, requisition_date::DATE AS date_report,
           date_report + if(isodow(date_report) = 6, 2, 1) AS date_delivery,
           coalesce(avg(qty_available), 0)::DECIMAL(30, 10) AS stock
    FROM purchase_requisition_line
    WHERE uom_name IS NOT NULL AND requisition_date::DATE = DATE '2024-01-20'
    GROUP BY product_id, date_report
), coming AS (
    SELECT product_id, scheduled_date::DATE AS date_report,
           sum((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12)) AS coming
    FROM stock_move WHERE state = 'done' AND location_dest_id = 13 AND location_id <> 13 GROUP BY ALL
), going AS (
    SELECT product_id, date_delivery, sum(product_uom_qty) AS going
    FROM sale_order_line, sale_order o WHERE o.id = order_id AND state IN ('progress', 'done') GROUP BY ALL
)
SELECT default_code AS product_code, tmpl_name AS product_name, round(stock, 2)::DOUBLE AS qoh,
       round(coalesce(coming, 0), 2)::DOUBLE AS qty_inbound,
       round(stock + coalesce(coming, 0), 2)::DOUBLE AS qty_available,
       round(coalesce(going, 0), 2)::DOUBLE AS qty_outbound, date_delivery, date_report
FROM seen
LEFT JOIN coming USING (product_id, date_report)
LEFT JOIN going USING (product_id, date_delivery)
JOIN product_product ON id = product_id
