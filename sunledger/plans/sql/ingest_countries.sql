WITH RECURSIVE {{pages}}, {{countries}},
batch AS (SELECT sid, max(name) AS name FROM ext_countries WHERE sid IS NOT NULL GROUP BY sid)
SELECT c.pk, c.sid, coalesce(b.name, c.name) AS name,
       CASE WHEN b.sid IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM pv_country c LEFT JOIN batch b ON b.sid = c.sid
UNION ALL
SELECT CAST((SELECT coalesce(max(pk), 0) FROM pv_country) + row_number() OVER (ORDER BY sid) AS BIGINT), sid, name,
       'created'
FROM batch WHERE sid NOT IN (SELECT sid FROM pv_country WHERE sid IS NOT NULL)
