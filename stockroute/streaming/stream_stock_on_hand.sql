WITH moves AS (
    SELECT *, round((product_qty / nullif(uom_factor, 0))::DECIMAL(38, 12), 3) AS units FROM stock_move
    WHERE state = 'done' AND product_id IS NOT NULL AND location_id <> location_dest_id AND units IS NOT NULL
), entries AS (
    SELECT product_id, location_dest_id AS location_id, units AS came, 0 AS went, write_date FROM moves
    UNION ALL
    SELECT product_id, location_id, 0, units, write_date FROM moves
)
SELECT product_id, location_id, sum(came)::DOUBLE AS qty_in, sum(went)::DOUBLE AS qty_out,
       sum(came - went)::DOUBLE AS on_hand, count(*) AS move_count, max(write_date) AS last_move
FROM entries WHERE location_id IN (12, 13, 61) GROUP BY ALL
