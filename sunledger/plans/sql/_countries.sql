ranking AS (
    SELECT url,
           list_filter(regexp_split_to_array(html, '(?i)<tr\b')[2:],
                       lambda r: regexp_matches(regexp_extract(r, '^([^>]*)>', 1), '(?i)\sclass\s*=\s*["'']?(?:[^"''>]*\s)?(e2|o2)(?:\s|["''>]|$)')
                            OR regexp_matches(regexp_extract(r, '^([^>]*)>', 1), '(?i)\sclass\s*=\s*["'']?(e2|o2)')) AS rrows
    FROM kinds
    WHERE kind = 'ranking' AND NOT regexp_matches(url, '[?&]p(=|&|#|$)')
),
firsts AS (
    SELECT TRY_CAST(regexp_extract(url, 'country=(\d+)', 1) AS BIGINT) AS sid,
           nullif(regexp_replace(
               replace(replace(regexp_extract(regexp_replace(regexp_split_to_array(rrows[1], '(?i)<td\b')[5], '^[^>]*>', ''),
                                              '^(?s)(?:<[^>]*>)*([^<]*)', 1), '&amp;', '&'), '&#39;', ''''),
               '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS name
    FROM ranking WHERE len(rrows) > 0
),
ext_countries AS (
    SELECT sid, coalesce(name, 'country_' || CAST(sid AS VARCHAR)) AS name FROM firsts
)
