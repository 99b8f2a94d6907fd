maps AS (
    SELECT TRY_CAST(regexp_extract(url, 'sid=(\d+)', 1) AS BIGINT) AS sid, fetched_at,
           list_filter(regexp_extract_all(html, '(?is)<script\b[^>]*>.*?</script\s*>'),
                       lambda s: contains(s, 'var mymap = L.map'))[1] AS script
    FROM kinds WHERE kind = 'map'
),
map_rows AS (
    SELECT sid,
       CAST(regexp_extract(script, 'center\s*:\s*\[\s*([-+]?[0-9.]+)\s*,\s*([-+]?[0-9.]+)\s*\]', 1) AS DOUBLE) AS latitude,
       CAST(regexp_extract(script, 'center\s*:\s*\[\s*([-+]?[0-9.]+)\s*,\s*([-+]?[0-9.]+)\s*\]', 2) AS DOUBLE) AS longitude,
       fetched_at
FROM maps WHERE regexp_matches(script, 'center\s*:\s*\[\s*([-+]?[0-9.]+)\s*,\s*([-+]?[0-9.]+)\s*\]')
)
