WITH items AS (
    SELECT res_id, write_date, id, unnest(changes) AS item, generate_subscripts(changes, 1) AS place
    FROM auditlog_log WHERE model_name = 'Product Template' AND res_id IS NOT NULL AND write_date IS NOT NULL
), edits AS (
    SELECT res_id, write_date, id, place, regexp_replace(item.new_value, '[ ,]', '', 'g') AS bare,
           try_cast(bare AS DECIMAL(16, 2)) AS price
    FROM items WHERE item.field_name = 'list_price' AND regexp_full_match(bare, '[0-9]{1,12}([.][0-9]{1,2})?')
)
SELECT res_id AS product_tmpl_id, price::DOUBLE AS list_price, (lag(price) OVER in_order)::DOUBLE AS previous_price,
       write_date AS changed_at, row_number() OVER in_order AS edit_count
FROM edits
WINDOW in_order AS (PARTITION BY res_id ORDER BY write_date, id, place)
QUALIFY lead(id) OVER in_order IS NULL
