WITH RECURSIVE {{pages}}, {{rows}}, {{units}}
SELECT raw, kwh_per_kw FROM efficiency
