WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{daily}}, {{periods}},
keyed AS (
    SELECT 'd' AS grain, sid, strftime(date, '%Y-%m-%d') AS period, url, row_pos, fetched_at, page_no FROM daily_batch
    UNION ALL
    SELECT 'w', sid, printf('%04d-W%02d', year, week), url, row_pos, fetched_at, page_no FROM weekly_batch
    UNION ALL
    SELECT 'm', sid, printf('%04d-%02d', year, month), url, row_pos, fetched_at, page_no FROM monthly_batch
    UNION ALL
    SELECT 'y', sid, printf('%04d', year), url, row_pos, fetched_at, page_no FROM yearly_batch
)
SELECT grain, sid, period, rows, k.url AS kept_url, k.row_pos AS kept_row_pos
FROM (
    SELECT grain, sid, period, count(*) AS rows,
           arg_max({'url': url, 'row_pos': row_pos}, (fetched_at, page_no, row_pos)) AS k
    FROM keyed GROUP BY grain, sid, period
) WHERE rows > 1
