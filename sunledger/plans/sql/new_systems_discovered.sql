WITH RECURSIVE {{pages}}, {{countries}}, {{listings}}
SELECT sid, w.country_sid, w.id, w.name, listings
FROM (
    SELECT sid, arg_max({'country_sid': country_sid, 'id': id, 'name': name}, (fetched_at, page_no, row_pos)) AS w,
           count(*) AS listings
    FROM listings WHERE sid NOT IN (SELECT sid FROM pv_system WHERE sid IS NOT NULL)
    GROUP BY sid
)
