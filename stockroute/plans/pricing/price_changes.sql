SELECT write_date AS changed_at, log.name AS record_name, item.old_value, item.new_value, e.name AS changed_by
FROM (SELECT *, unnest(changes) AS item FROM auditlog_log) log LEFT JOIN res_partner e ON e.id = user_partner_id
WHERE model_name = 'Product Template' AND write_date >= TIMESTAMP '2024-01-17' AND item.field_name = 'list_price'
