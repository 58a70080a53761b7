WITH ledger AS (
    SELECT id, product_id, write_date, write_date::DATE AS moved_on,
           if(location_dest_id IN (12, 61), 1, -1) AS direction,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units IS NOT NULL
), days AS (
    SELECT unnest(generate_series(DATE '2023-11-06', DATE '2024-01-28', INTERVAL 1 DAY))::DATE AS day
), empty_days AS (
    SELECT product_id, day, sum(direction * units) AS closing,
           day - row_number() OVER (PARTITION BY product_id ORDER BY day)::INTEGER AS spell
    FROM ledger JOIN days ON moved_on <= day GROUP BY product_id, day HAVING closing <= 0
)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS day_count,
       min(closing)::DOUBLE AS lowest, max(day) = DATE '2024-01-28' AS ongoing
FROM empty_days GROUP BY product_id, spell
