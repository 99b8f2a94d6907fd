WITH ok AS (
    SELECT r.request_id, min(c.sid) AS country_sid
    FROM pv_name_requests r JOIN pv_country c ON c.name = r.name
    WHERE r.target = 'country'
    GROUP BY r.request_id
    HAVING count(*) = 1
)
SELECT ok.request_id, ok.country_sid, s.pk, s.sid, s.name
FROM ok JOIN pv_system s ON s.country_sid = ok.country_sid
