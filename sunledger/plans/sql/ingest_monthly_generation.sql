WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{periods}},
accepted AS (
    SELECT * FROM monthly_batch WHERE sid IN (SELECT sid FROM pv_system WHERE sid IS NOT NULL)
),
winners AS (
    SELECT sid, year, month, arg_max({'generated_kwh': generated_kwh, 'efficiency_kwh_per_kw': efficiency_kwh_per_kw, 'exported_kwh': exported_kwh, 'fit_credit': fit_credit, 'low_kwh': low_kwh, 'high_kwh': high_kwh, 'average_kwh': average_kwh}, (fetched_at, page_no, row_pos)) AS m
    FROM accepted GROUP BY sid, year, month
)
SELECT d.pk, d.sid, d.year, d.month,
           CASE WHEN w.sid IS NOT NULL THEN w.m.generated_kwh ELSE d.generated_kwh END AS generated_kwh,
           CASE WHEN w.sid IS NOT NULL THEN w.m.efficiency_kwh_per_kw ELSE d.efficiency_kwh_per_kw END AS efficiency_kwh_per_kw,
           CASE WHEN w.sid IS NOT NULL THEN w.m.exported_kwh ELSE d.exported_kwh END AS exported_kwh,
           CASE WHEN w.sid IS NOT NULL THEN w.m.fit_credit ELSE d.fit_credit END AS fit_credit,
           CASE WHEN w.sid IS NOT NULL THEN w.m.low_kwh ELSE d.low_kwh END AS low_kwh,
           CASE WHEN w.sid IS NOT NULL THEN w.m.high_kwh ELSE d.high_kwh END AS high_kwh,
           CASE WHEN w.sid IS NOT NULL THEN w.m.average_kwh ELSE d.average_kwh END AS average_kwh,
           CASE WHEN w.sid IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM pv_monthly d LEFT JOIN winners w ON w.sid = d.sid AND w.year = d.year AND w.month = d.month
UNION ALL
SELECT CAST((SELECT coalesce(max(pk), 0) FROM pv_monthly) + row_number() OVER (ORDER BY w.sid, w.year, w.month) AS BIGINT),
       w.sid, w.year, w.month, w.m.generated_kwh, w.m.efficiency_kwh_per_kw, w.m.exported_kwh, w.m.fit_credit, w.m.low_kwh, w.m.high_kwh, w.m.average_kwh, 'created'
FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM pv_monthly d WHERE d.sid = w.sid AND w.year = d.year AND w.month = d.month)
