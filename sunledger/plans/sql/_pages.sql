latest AS (
    SELECT url,
           arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
           max(fetched_at) AS fetched_at,
           arg_max({'h': html}, (fetched_at, fetch_id)).h AS html
    FROM pv_pages
    WHERE status = 200
    GROUP BY url
),
kinds AS (
    SELECT *,
           CASE regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?/?([^?#]*)', 1)
               WHEN 'ladder.jsp' THEN 'ranking'
               WHEN 'display.jsp' THEN 'specs'
               WHEN 'listmap.jsp' THEN 'map'
               WHEN 'list.jsp' THEN 'daily'
               WHEN 'aggregate.jsp' THEN 'period'
               ELSE 'other'
           END AS kind
    FROM latest
),
anchors AS (
    SELECT url, kind, fetched_at,
           list_filter(
               regexp_extract_all(html, '(?is)<a\b[^>]*>.*?</a\s*>'),
               lambda a: contains(regexp_replace(regexp_replace(a, '^(?s)<[^>]*>', ''), '(?s)<[^>]*>', '', 'g'), 'Next')
           )[1] AS anchor
    FROM kinds
    WHERE kind IN ('ranking', 'daily', 'period')
),
links AS (
    SELECT url, kind, fetched_at,
           CASE WHEN regexp_matches(anchor, '(?is)^<a\b[^>]*?\shref\s*=')
                THEN split_part(url, '?', 1) || replace(replace(replace(replace(replace(replace(
                         coalesce(nullif(regexp_extract(anchor, '(?is)^<a\b[^>]*?\shref\s*=\s*"([^"]*)"', 1), ''),
                                  nullif(regexp_extract(anchor, '(?is)^<a\b[^>]*?\shref\s*=\s*''([^'']*)''', 1), ''),
                                  regexp_extract(anchor, '(?is)^<a\b[^>]*?\shref\s*=\s*([^\s>"'']+)', 1)),
                         '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&laquo;', '«'), '&raquo;', '»'), '&amp;', '&')
           END AS next_url
    FROM anchors
),
walk(chain_url, url, page_no, path) AS (
    SELECT url, url, 0, [url]
    FROM links
    WHERE NOT regexp_matches(url, '[?&]p(=|&|#|$)')
    UNION ALL
    SELECT w.chain_url, n.url, w.page_no + 1, list_append(w.path, n.url)
    FROM walk w
    JOIN links c ON c.url = w.url
    JOIN links n ON n.url = c.next_url
    WHERE NOT list_contains(w.path, n.url)
),
chain_ends AS (
    SELECT w.chain_url, count(*) AS pages, arg_max({'n': l.next_url}, w.page_no).n AS last_next,
           arg_max(w.path, w.page_no) AS path
    FROM walk w JOIN links l ON l.url = w.url
    GROUP BY w.chain_url
),
chains AS (
    SELECT e.chain_url, l.kind,
           TRY_CAST(regexp_extract(e.chain_url, '[?&]country=([^&#]*)', 1) AS BIGINT) AS country_sid,
           TRY_CAST(regexp_extract(e.chain_url, '[?&]sid=([^&#]*)', 1) AS BIGINT) AS sid,
           TRY_CAST(regexp_extract(e.chain_url, '[?&]id=([^&#]*)', 1) AS BIGINT) AS id,
           CASE WHEN regexp_matches(e.chain_url, '[?&]t=') THEN regexp_extract(e.chain_url, '[?&]t=([^&#]*)', 1) END AS grain,
           CAST(e.pages AS INTEGER) AS pages,
           CASE WHEN e.last_next IS NULL THEN NULL
                WHEN list_contains(e.path, e.last_next) THEN 'cycle'
                ELSE 'missing' END AS reason,
           e.last_next AS missing_url
    FROM chain_ends e JOIN links l ON l.url = e.chain_url
),
chain_pages AS (
    SELECT c.chain_url, w.url, CAST(w.page_no AS INTEGER) AS page_no, c.kind, c.country_sid, c.sid, c.id, c.grain,
           l.fetched_at, c.reason IS NULL AS complete
    FROM walk w JOIN chains c ON c.chain_url = w.chain_url JOIN links l ON l.url = w.url
)
