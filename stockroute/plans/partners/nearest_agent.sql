WITH places AS (
    SELECT id, is_agent IS TRUE AS agent,
           [p FOR p IN profiles IF abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
                                   AND NOT (p.latitude = 0 AND p.longitude = 0)][1] AS place,
           radians(place['latitude']) AS north, radians(place['longitude']) AS east
    FROM res_partner
), in_reach AS (
    SELECT c.id, a.id AS agent_id,
           round(2 * 6371000 * asin(sqrt(least(1, sin((a.north - c.north) / 2) ^ 2
               + cos(a.north) * cos(c.north) * sin((a.east - c.east) / 2) ^ 2))))::BIGINT AS distance_m
    FROM places c JOIN places a ON a.north BETWEEN c.north - 0.001 AND c.north + 0.001
    WHERE a.agent AND NOT c.agent AND distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY distance_m, a.id) = 1
)
SELECT id AS partner_id, agent_id, distance_m
FROM places LEFT JOIN in_reach USING (id) WHERE NOT agent AND place IS NOT NULL
