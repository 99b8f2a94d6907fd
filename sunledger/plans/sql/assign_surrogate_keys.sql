WITH RECURSIVE {{pages}}, {{countries}}, {{listings}}
SELECT sid, min(pk) AS pk, false AS is_new FROM pv_system GROUP BY sid
UNION ALL
SELECT sid, CAST((SELECT coalesce(max(pk), 0) FROM pv_system) + row_number() OVER (ORDER BY sid) AS BIGINT), true
FROM (SELECT DISTINCT sid FROM listings WHERE sid NOT IN (SELECT sid FROM pv_system WHERE sid IS NOT NULL))
