WITH matches AS (
    SELECT 'country' AS target, name, count(*) AS matches, min(sid) AS key FROM pv_country
    WHERE name IS NOT NULL GROUP BY name
    UNION ALL
    SELECT 'system', name, count(*), min(coalesce(sid, id)) FROM pv_system
    WHERE name IS NOT NULL GROUP BY name
)
SELECT r.request_id, r.target, r.name,
       CASE WHEN coalesce(m.matches, 0) = 1 THEN 'ok' WHEN coalesce(m.matches, 0) = 0 THEN 'missing'
            ELSE 'ambiguous' END AS status,
       CASE WHEN m.matches = 1 THEN CAST(m.key AS BIGINT) END AS sid,
       CAST(coalesce(m.matches, 0) AS BIGINT) AS matches
FROM pv_name_requests r LEFT JOIN matches m ON m.target = r.target AND m.name = r.name
