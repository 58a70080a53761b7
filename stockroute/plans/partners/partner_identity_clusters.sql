WITH RECURSIVE keys AS (
    SELECT id, 'phone' AS kind, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS key
    FROM res_partner WHERE length(key) = 10 AND key <> '0000000000'
    UNION ALL
    SELECT id, 'name', trim(regexp_replace(
               translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ') AS key
    FROM res_partner WHERE key <> ''
), reached(partner_id, other_id) AS (
    SELECT id, id FROM res_partner
    UNION
    SELECT partner_id, b.id FROM reached, keys a, keys b WHERE a.id = other_id AND a.kind = b.kind AND a.key = b.key
)
SELECT partner_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
