WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{daily}}
SELECT * FROM daily_batch
