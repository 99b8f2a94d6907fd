WITH lines AS (
    SELECT line_no, regexp_replace(line, '[\t\n\x{0B}\f\r\pZ\x{85}]+$', '') AS l FROM pv_country_lines
),
fields AS (
    SELECT line_no, string_split(l, ':') AS f FROM lines WHERE contains(l, ':')
),
parsed AS (
    SELECT f[1] AS name,
           CASE WHEN regexp_matches(regexp_replace(f[2], '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '^[-+]?\d+$')
                THEN TRY_CAST(regexp_replace(f[2], '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g') AS BIGINT) END AS sid,
           line_no
    FROM fields
)
SELECT name, arg_max({'s': sid}, line_no).s AS sid, max(line_no) AS line_no FROM parsed GROUP BY name
