WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{periods}}
SELECT * FROM monthly_batch
