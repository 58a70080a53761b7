WITH items AS (
    SELECT res_id, write_date, id, unnest(changes) AS item, generate_subscripts(changes, 1) AS place
    FROM auditlog_log WHERE model_name = 'Product Template' AND res_id IS NOT NULL AND write_date IS NOT NULL
), edits AS (
    SELECT res_id, write_date, id, place, regexp_replace(item.new_value, '[ ,]', '', 'g') AS bare,
           try_cast(bare AS DECIMAL(16, 2)) AS price
    FROM items WHERE item.field_name = 'list_price' AND regexp_full_match(bare, '[0-9]{1,12}([.][0-9]{1,2})?')
), settled AS (
    FROM edits QUALIFY row_number() OVER (PARTITION BY res_id, write_date ORDER BY id DESC, place DESC) = 1
), steps AS (
    FROM settled QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY res_id ORDER BY write_date)
)
SELECT res_id AS product_tmpl_id, write_date AS valid_from,
       lead(write_date) OVER (PARTITION BY res_id ORDER BY write_date) AS valid_to, price::DOUBLE AS list_price
FROM steps
