SELECT d.pk, d.sid, d.date, d.generated_kwh, s.name AS system_name, s.country_sid, c.name AS country_name
FROM pv_daily d
LEFT JOIN pv_system s ON s.sid = d.sid
LEFT JOIN pv_country c ON c.sid = s.country_sid
