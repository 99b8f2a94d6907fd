names AS (
    SELECT coalesce(e.sid, c.sid) AS sid, coalesce(e.name, c.name) AS name
    FROM (SELECT sid, name FROM pv_country) c FULL JOIN ext_countries e ON e.sid = c.sid
),
rank_rows AS (
    SELECT p.url, p.page_no, p.country_sid, p.fetched_at,
           CAST(generate_subscripts(k.rrows, 1) - 1 AS INTEGER) AS row_pos, unnest(k.rrows) AS r
    FROM chain_pages p
    JOIN (
        SELECT url,
               list_filter(regexp_split_to_array(html, '(?i)<tr\b')[2:],
                           lambda r: regexp_matches(regexp_extract(r, '^([^>]*)>', 1), '(?i)\sclass\s*=\s*["'']?(?:[^"''>]*\s)?(e2|o2)(?:\s|["''>]|$)')) AS rrows
        FROM kinds WHERE kind = 'ranking'
    ) k ON k.url = p.url
    WHERE p.kind = 'ranking' AND p.complete
),
rank_links AS (
    SELECT *, regexp_extract(anchor, '(?is)^<a\b[^>]*?\shref\s*=\s*"([^"]*)"', 1) AS raw_href
    FROM (SELECT *, regexp_extract(r, '(?is)<a\b[^>]*>.*?</a\s*>') AS anchor FROM rank_rows)
),
listings_all AS (
    SELECT l.country_sid,
           TRY_CAST(regexp_extract(replace(l.raw_href, '&amp;', '&'), 'sid=(\d+)', 1) AS BIGINT) AS sid,
           TRY_CAST(regexp_extract(replace(l.raw_href, '&amp;', '&'), '[?&]id=(\d+)', 1) AS BIGINT) AS id,
           TRY_CAST(regexp_extract(l.raw_href, 'id=(\d+)', 1) AS BIGINT) AS legacy_id,
           nullif(regexp_replace(replace(replace(
               regexp_extract(regexp_replace(l.anchor, '^(?s)<[^>]*>', ''), '^(?s)(?:<[^>]*>)*([^<]*)', 1),
               '&#39;', ''''), '&amp;', '&'),
               '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '') AS name,
           l.url, l.page_no, l.row_pos, l.fetched_at,
           lower(regexp_replace(replace(regexp_extract(regexp_replace(regexp_split_to_array(l.r, '(?i)<td\b')[5], '^[^>]*>', ''),
                                          '^(?s)(?:<[^>]*>)*([^<]*)', 1), '&amp;', '&'),
                                '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g')) AS row_country,
           lower(regexp_replace(n.name, '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g')) AS chain_country
    FROM rank_links l JOIN names n ON n.sid = l.country_sid
),
listings AS (
    SELECT country_sid, sid, id, legacy_id, name, url, page_no, row_pos, fetched_at
    FROM listings_all WHERE sid IS NOT NULL AND row_country = chain_country
)
