WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{daily}}
SELECT url, row_pos, sid, date, reason IS NULL AS accepted, reason FROM daily_checked
