WITH RECURSIVE {{pages}}, {{rows}}
SELECT * FROM daily_rows
