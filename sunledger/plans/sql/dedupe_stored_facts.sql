SELECT w.pk, sid, date, w.generated_kwh, w.efficiency_kwh_per_kw, w.exported_kwh, w.peak_power, w.peak_time,
       w.conditions, duplicates
FROM (
    SELECT sid, date, arg_max(d, pk) AS w, count(*) - 1 AS duplicates
    FROM pv_daily d GROUP BY sid, date
)
