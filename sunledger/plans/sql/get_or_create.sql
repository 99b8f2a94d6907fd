WITH RECURSIVE {{pages}}, {{countries}},
wanted AS (SELECT sid, min(name) AS name FROM ext_countries WHERE sid IS NOT NULL GROUP BY sid)
SELECT c.pk, c.sid, c.name, false AS created
FROM pv_country c WHERE c.sid IN (SELECT sid FROM wanted)
UNION ALL
SELECT CAST((SELECT coalesce(max(pk), 0) FROM pv_country) + row_number() OVER (ORDER BY sid) AS BIGINT), sid, name, true
FROM wanted WHERE sid NOT IN (SELECT sid FROM pv_country WHERE sid IS NOT NULL)
