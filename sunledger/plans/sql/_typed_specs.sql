typed_specs AS (
    SELECT sid,
           CASE WHEN regexp_matches(regexp_replace(number_of_panels, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '^[-+]?\d+$')
                THEN TRY_CAST(regexp_replace(number_of_panels, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g') AS INTEGER) END AS number_of_panels,
           CAST(CASE lower(regexp_extract(panel_max_power, '^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$', 2))
                WHEN 'w' THEN 1 WHEN 'kw' THEN 1000 WHEN 'mw' THEN 1000000 END
                * TRY_CAST(replace(regexp_extract(panel_max_power, '^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$', 1), ',', '') AS DECIMAL(38,10)) AS DOUBLE) AS panel_max_power,
           CAST(CASE lower(regexp_extract(size, '^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$', 2))
                WHEN 'w' THEN 1 WHEN 'kw' THEN 1000 WHEN 'mw' THEN 1000000 END
                * TRY_CAST(replace(regexp_extract(size, '^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$', 1), ',', '') AS DECIMAL(38,10)) AS DOUBLE) AS size,
           nullif(regexp_replace(panel_brand, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS panel_brand,
           nullif(regexp_replace(orientation, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS orientation,
           CASE WHEN regexp_matches(regexp_replace(number_of_inverters, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '^[-+]?\d+$')
                THEN TRY_CAST(regexp_replace(number_of_inverters, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g') AS INTEGER) END AS number_of_inverters,
           nullif(regexp_replace(inverter_brand, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS inverter_brand,
           CAST(CASE lower(regexp_extract(inverter_size, '^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$', 2))
                WHEN 'w' THEN 1 WHEN 'kw' THEN 1000 WHEN 'mw' THEN 1000000 END
                * TRY_CAST(replace(regexp_extract(inverter_size, '^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$', 1), ',', '') AS DECIMAL(38,10)) AS DOUBLE) AS inverter_size,
           nullif(regexp_replace(post_code, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS post_code,
           nullif(regexp_replace(installation_date, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS installation_date,
           nullif(regexp_replace(shading, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS shading,
           TRY_CAST(nullif(regexp_extract(regexp_replace(tilt, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '^([-+]?\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS tilt,
           nullif(regexp_replace(comments, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS comments,
           fetched_at
    FROM spec_text
)
