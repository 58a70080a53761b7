WITH ledger AS (
    SELECT id, product_id, write_date, write_date::DATE AS moved_on,
           if(location_dest_id IN (12, 61), 1, -1) AS direction,
           round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units
    FROM stock_move
    WHERE state = 'done' AND (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
      AND product_id IS NOT NULL AND write_date IS NOT NULL AND units IS NOT NULL
), shelf AS (
    SELECT *, sum(if(direction = 1, units, 0)) OVER (PARTITION BY product_id ORDER BY write_date, id)
              - sum(if(direction = -1, units, 0)) OVER (PARTITION BY product_id) AS surplus
    FROM ledger WHERE units > 0 AND moved_on <= DATE '2024-01-19'
)
SELECT id AS move_id, product_id, moved_on AS received_on, units::DOUBLE AS qty_in,
       least(units, surplus)::DOUBLE AS qty_left, (DATE '2024-01-19' - moved_on)::INTEGER AS age_days
FROM shelf WHERE direction = 1 AND surplus > 0
