period_typed AS (
    SELECT r.*, 
           g.kwh AS generated_kwh, f.kwh_per_kw AS efficiency_kwh_per_kw, x.kwh AS exported_kwh,
           lo.kwh AS low_kwh, hi.kwh AS high_kwh, av.kwh AS average_kwh
    FROM period_rows r
    LEFT JOIN energy g ON g.raw = r.generated
    LEFT JOIN energy x ON x.raw = r.exported
    LEFT JOIN energy lo ON lo.raw = r.low
    LEFT JOIN energy hi ON hi.raw = r.high
    LEFT JOIN energy av ON av.raw = r.average
    LEFT JOIN efficiency f ON f.raw = r.efficiency
    WHERE r.complete
),
weekly_labels AS (
    SELECT *,
           make_date(TRY_CAST(regexp_extract(period, '^(\d{4})-(\d{1,2})$', 1) AS INTEGER), 1, 1) AS jan1,
           TRY_CAST(regexp_extract(period, '^(\d{4})-(\d{1,2})$', 2) AS INTEGER) AS w
    FROM period_typed
    WHERE grain = 'w' AND regexp_matches(period, '^(\d{4})-(\d{1,2})$')
          AND TRY_CAST(regexp_extract(period, '^(\d{4})-(\d{1,2})$', 2) AS INTEGER) <= 53
),
weekly_batch AS (
    SELECT sid, CAST(isoyear(monday) AS INTEGER) AS year, CAST(week(monday) AS INTEGER) AS week,
           generated_kwh, efficiency_kwh_per_kw, exported_kwh, fit_credit, low_kwh, high_kwh, average_kwh,
           url, page_no, row_pos, fetched_at
    FROM (SELECT *, jan1 + CAST(CASE WHEN w = 0 THEN -(isodow(jan1) - 1)
                                     ELSE (7 - (isodow(jan1) - 1)) % 7 + 7 * (w - 1) END AS INTEGER) AS monday
          FROM weekly_labels)
),
monthly_batch AS (
    SELECT sid, 2000 + TRY_CAST(regexp_extract(period, '^([A-Za-z]{3}) (\d{2})$', 2) AS INTEGER) AS year,
           CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(regexp_extract(period, '^([A-Za-z]{3}) (\d{2})$', 1))) AS INTEGER) AS month,
           generated_kwh, efficiency_kwh_per_kw, exported_kwh, fit_credit, low_kwh, high_kwh, average_kwh,
           url, page_no, row_pos, fetched_at
    FROM period_typed
    WHERE grain = 'm' AND regexp_matches(period, '^([A-Za-z]{3}) (\d{2})$')
          AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                            lower(regexp_extract(period, '^([A-Za-z]{3}) (\d{2})$', 1))) > 0
),
yearly_batch AS (
    SELECT sid, TRY_CAST(period AS INTEGER) AS year,
           generated_kwh, efficiency_kwh_per_kw, exported_kwh, fit_credit, low_kwh, high_kwh, average_kwh,
           url, page_no, row_pos, fetched_at
    FROM period_typed WHERE grain = 'y' AND regexp_matches(period, '^\d{4}$')
)
