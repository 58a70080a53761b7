WITH profiles AS (SELECT id AS partner_id, unnest(profiles, recursive := true) FROM res_partner)
SELECT o.id AS so_id, o.name AS so_name, o.state AS so_state, o.date_order, confirmation_date::DATE AS date_confirm,
       o.date_delivery, u.id AS agent_id, u.name AS agent_name, route_id, route_name, i.invoice_id, i.invoice_number,
       i.receipt_ref, i.invoice_state, i.date_invoice, p.id AS product_id, p.default_code AS product_code,
       p.tmpl_name AS product_name, i.quantity::DOUBLE AS qty_invoice, confirmation_date::DATE AS date_report
FROM sale_order o, res_partner u, profiles f, sale_order_line l, account_invoice_line link, account_invoice_line i,
     product_product p
WHERE u.id = o.user_partner_id AND f.partner_id = u.id AND route_id IS NOT NULL
  AND l.order_id = o.id AND link.sale_line_id = l.id AND i.invoice_id = link.invoice_id AND p.id = i.product_id
  AND o.state IN ('progress', 'done') AND confirmation_date::DATE = DATE '2024-01-19'
  AND o.date_delivery = confirmation_date::DATE + if(isodow(confirmation_date) = 6, 2, 1)
QUALIFY row_number() OVER (PARTITION BY o.id, p.id ORDER BY route_id, route_name, i.invoice_id, i.invoice_number,
                           i.receipt_ref, i.invoice_state, i.date_invoice, i.quantity) = 1
