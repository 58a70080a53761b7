SELECT line_id, count(*) OVER line AS report_count, coalesce(sum(qty) OVER line, 0)::DOUBLE AS delivered,
       date_sync AS last_sync, balance::DOUBLE AS balance, processed
FROM (SELECT DISTINCT * FROM ofs_delivery WHERE line_id IS NOT NULL AND date_sync IS NOT NULL)
WINDOW line AS (PARTITION BY line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY date_sync DESC, balance, processed DESC NULLS LAST) = 1
