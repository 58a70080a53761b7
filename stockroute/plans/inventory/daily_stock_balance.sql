WITH ledger AS (
    SELECT id, product_id, write_date, write_date::DATE AS moved_on,
           if(location_dest_id IN (12, 61), 1, -1) AS direction,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units IS NOT NULL
), days AS (
    SELECT unnest(generate_series(DATE '2023-11-06', DATE '2024-01-28', INTERVAL 1 DAY))::DATE AS day
)
SELECT product_id, day AS stock_date, sum(if(moved_on = day AND direction = 1, units, 0))::DOUBLE AS inflow,
       sum(if(moved_on = day AND direction = -1, units, 0))::DOUBLE AS outflow,
       sum(direction * units)::DOUBLE AS closing
FROM ledger JOIN days ON moved_on <= day GROUP BY ALL
