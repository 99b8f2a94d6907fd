WITH RECURSIVE {{pages}}, {{rows}}, {{units}}
SELECT raw, kwh FROM energy
