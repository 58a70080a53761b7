SELECT write_date AS changed_at, pricelist_name, log.name AS record_name, item.field_name, item.old_value,
       item.new_value, e.name AS changed_by
FROM (SELECT *, unnest(changes) AS item FROM auditlog_log) log LEFT JOIN res_partner e ON e.id = user_partner_id
WHERE model_name = 'Pricelist item' AND write_date >= TIMESTAMP '2024-01-17'
