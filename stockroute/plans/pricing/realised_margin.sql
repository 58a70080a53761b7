WITH posted AS (
    FROM account_invoice_line
    WHERE invoice_state IN ('open', 'paid') AND uom_factor > 0
      AND product_id IS NOT NULL AND create_date IS NOT NULL AND price_unit IS NOT NULL
), sales AS (
    FROM posted WHERE invoice_type = 'out_invoice' AND quantity IS NOT NULL
), costs AS (
    SELECT product_id, create_date, arg_max(round(price_unit::DECIMAL(38, 2) * uom_factor, 2), id) AS unit_cost
    FROM posted WHERE invoice_type = 'in_invoice' GROUP BY ALL
), monthly AS (
    SELECT s.product_id, date_trunc('month', s.create_date)::DATE AS month_start, count(unit_cost) AS costed_lines,
           count(*) - count(unit_cost) AS uncosted_lines,
           coalesce(sum(quantity::DECIMAL(38, 3) * price_unit) FILTER (unit_cost IS NOT NULL), 0) AS earned,
           coalesce(sum(round((quantity / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) * unit_cost), 0) AS spent
    FROM sales s ASOF LEFT JOIN costs c ON s.product_id = c.product_id AND s.create_date >= c.create_date
    GROUP BY ALL
)
SELECT * EXCLUDE (earned, spent), earned::DOUBLE AS revenue, spent::DOUBLE AS cost, (earned - spent)::DOUBLE AS margin
FROM monthly
