daily_typed AS (
    SELECT r.sid,
           CASE WHEN regexp_matches(r.date, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN
               TRY_CAST(printf('%04d-%02d-%02d',
                    CASE WHEN CAST(regexp_extract(r.date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) >= 69
                         THEN 1900 ELSE 2000 END + CAST(regexp_extract(r.date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER),
                    CAST(regexp_extract(r.date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER),
                    CAST(regexp_extract(r.date, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER)) AS DATE)
           END AS date,
           g.kwh AS generated_kwh, f.kwh_per_kw AS efficiency_kwh_per_kw, x.kwh AS exported_kwh,
           g.kwh_legacy AS generated_kwh_legacy, f.kwh_per_kw_legacy AS efficiency_kwh_per_kw_legacy,
           x.kwh_legacy AS exported_kwh_legacy,
           r.peak_power,
           CASE WHEN regexp_matches(r.peak_time, '^(1[0-2]|0?[1-9]):([0-5]?\d)([AaPp][Mm])$') THEN
               printf('%02d:%02d:00',
                   CAST(regexp_extract(r.peak_time, '^(1[0-2]|0?[1-9]):', 1) AS INTEGER) % 12
                     + CASE WHEN upper(regexp_extract(r.peak_time, '([AaPp][Mm])$', 1)) = 'PM' THEN 12 ELSE 0 END,
                   CAST(regexp_extract(r.peak_time, ':([0-5]?\d)', 1) AS INTEGER))
           END AS peak_time,
           r.conditions, r.url, r.page_no, r.row_pos, r.fetched_at
    FROM daily_rows r
    LEFT JOIN energy g ON g.raw = r.generated
    LEFT JOIN energy x ON x.raw = r.exported
    LEFT JOIN efficiency f ON f.raw = r.efficiency
    WHERE r.complete
),
daily_batch AS (
    SELECT sid, date, generated_kwh, efficiency_kwh_per_kw, exported_kwh, peak_power, peak_time, conditions,
           url, page_no, row_pos, fetched_at
    FROM daily_typed WHERE date IS NOT NULL
),
daily_checked AS (
    SELECT b.*,
           CASE WHEN b.sid IS NULL THEN 'missing_sid'
                WHEN b.date IS NULL THEN 'missing_required'
                WHEN b.sid NOT IN (SELECT sid FROM pv_system WHERE sid IS NOT NULL) THEN 'no_parent' END AS reason
    FROM daily_batch b
),
daily_winners AS (
    SELECT sid, date,
           arg_max((generated_kwh, efficiency_kwh_per_kw, exported_kwh, peak_power, peak_time, conditions),
                   (fetched_at, page_no, row_pos)) AS w
    FROM daily_checked WHERE reason IS NULL
    GROUP BY sid, date
),
daily_merged AS (
    SELECT d.pk, d.sid, d.date,
           CASE WHEN w.sid IS NOT NULL THEN w.w[1] ELSE d.generated_kwh END AS generated_kwh,
           CASE WHEN w.sid IS NOT NULL THEN w.w[2] ELSE d.efficiency_kwh_per_kw END AS efficiency_kwh_per_kw,
           CASE WHEN w.sid IS NOT NULL THEN w.w[3] ELSE d.exported_kwh END AS exported_kwh,
           CASE WHEN w.sid IS NOT NULL THEN w.w[4] ELSE d.peak_power END AS peak_power,
           CASE WHEN w.sid IS NOT NULL THEN w.w[5] ELSE d.peak_time END AS peak_time,
           CASE WHEN w.sid IS NOT NULL THEN w.w[6] ELSE d.conditions END AS conditions,
           CASE WHEN w.sid IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
    FROM pv_daily d LEFT JOIN daily_winners w ON w.sid = d.sid AND w.date = d.date
    UNION ALL
    SELECT CAST((SELECT coalesce(max(pk), 0) FROM pv_daily) + row_number() OVER (ORDER BY w.sid, w.date) AS BIGINT),
           w.sid, w.date, w.w[1], w.w[2], w.w[3], w.w[4], w.w[5], w.w[6], 'created'
    FROM daily_winners w
    WHERE NOT EXISTS (SELECT 1 FROM pv_daily d WHERE d.sid = w.sid AND d.date = w.date)
)
