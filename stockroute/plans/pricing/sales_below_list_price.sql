WITH items AS (
    SELECT res_id, write_date, id, unnest(changes) AS item, generate_subscripts(changes, 1) AS place
    FROM auditlog_log WHERE model_name = 'Product Template' AND res_id IS NOT NULL AND write_date IS NOT NULL
), edits AS (
    SELECT res_id, write_date, id, place, regexp_replace(item.new_value, '[ ,]', '', 'g') AS bare,
           try_cast(bare AS DECIMAL(16, 2)) AS price
    FROM items WHERE item.field_name = 'list_price' AND regexp_full_match(bare, '[0-9]{1,12}([.][0-9]{1,2})?')
), settled AS (
    FROM edits QUALIFY row_number() OVER (PARTITION BY res_id, write_date ORDER BY id DESC, place DESC) = 1
), sold AS (
    SELECT l.id AS line_id, order_id, product_id, price_unit, product_uom_qty, create_date, product_tmpl_id, list_price
    FROM sale_order_line l, sale_order o, product_product p
    WHERE o.id = order_id AND p.id = product_id AND state IN ('sale', 'progress', 'done') AND create_date IS NOT NULL
), priced AS (
    SELECT sold.*, if(product_tmpl_id IN (SELECT res_id FROM edits), price, list_price) AS in_force
    FROM sold ASOF LEFT JOIN settled ON product_tmpl_id = res_id AND create_date >= write_date
)
SELECT line_id, order_id, product_id, price_unit::DOUBLE AS price_unit, in_force::DOUBLE AS price_in_force,
       ((in_force - price_unit)::DECIMAL(38, 2) * product_uom_qty)::DOUBLE AS forgone
FROM priced WHERE price_unit < in_force
