spec_pages AS (
    SELECT TRY_CAST(regexp_extract(url, 'sid=(\d+)', 1) AS BIGINT) AS sid, fetched_at,
           flatten(list_transform(
               regexp_split_to_array(regexp_extract(html, '(?is)<table\b[^>]*>(.*?)(?:</table\s*>|\z)', 1), '(?i)<tr\b')[2:],
               lambda r: list_transform(
                        regexp_extract_all(coalesce(regexp_split_to_array(r, '(?i)<td\b')[3], ''),
                                           '(?is)<input\b[^>]*?\svalue\s*=\s*"([^"]*)"', 1),
                        lambda v: replace(replace(replace(v, '&quot;', '"'), '&#39;', ''''), '&amp;', '&'))
           )) AS v
    FROM kinds WHERE kind = 'specs'
),
spec_text AS (
    SELECT sid, v[1] AS number_of_panels, v[2] AS panel_max_power, v[3] AS size, v[4] AS panel_brand,
       v[5] AS orientation, v[6] AS number_of_inverters, v[7] AS inverter_brand, v[8] AS inverter_size,
       v[9] AS post_code, v[10] AS installation_date, v[11] AS shading, v[12] AS tilt, v[13] AS comments,
       fetched_at
FROM spec_pages WHERE len(v) >= 13
)
