WITH RECURSIVE {{pages}}, {{rows}}, {{units}}, {{daily}}
SELECT m.sid, m.date, m.generated_kwh, s.name AS system_name, c.name AS country_name
FROM daily_merged m
LEFT JOIN pv_system s ON s.sid = m.sid
LEFT JOIN pv_country c ON c.sid = s.country_sid
WHERE m.generated_kwh >= 250
