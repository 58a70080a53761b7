SELECT location_id, product_id, count(*) AS picks,
       (sum(count(*)) OVER (PARTITION BY location_id))::BIGINT AS total_picks
FROM stock_move
WHERE state = 'done' AND product_id IS NOT NULL AND location_id IN (12, 13, 61) AND location_dest_id = 9
GROUP BY location_id, product_id
QUALIFY picks * 5000 >= total_picks
