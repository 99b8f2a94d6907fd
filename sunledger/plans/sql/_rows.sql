tb_rows AS (
    SELECT p.chain_url, p.url, p.page_no, p.kind, p.sid, p.id, p.grain, p.fetched_at, p.complete,
           regexp_split_to_array(
               regexp_extract(k.html, '(?is)<table\b[^>]*\sid\s*=\s*["'']?tb["''\s>][^>]*>(.*?)(?:</table\s*>|\z)', 1),
               '(?i)<tr\b'
           ) AS parts
    FROM chain_pages p JOIN kinds k ON k.url = p.url
    WHERE p.kind IN ('daily', 'period')
),
page_rows AS (
    SELECT chain_url, url, page_no, kind, sid, id, grain, fetched_at, complete,
           CAST(generate_subscripts(parts, 1) - 4 AS INTEGER) AS row_pos, unnest(parts) AS part
    FROM tb_rows
),
cell_rows AS (
    SELECT * EXCLUDE (part),
           list_transform(
               regexp_split_to_array(part, '(?i)<td\b')[2:],
               lambda c: nullif(regexp_replace(
                        replace(replace(replace(replace(replace(replace(
                            regexp_extract(regexp_replace(c, '^[^>]*>', ''), '^(?s)(?:<[^>]*>)*([^<]*)', 1),
                            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&laquo;', '«'), '&raquo;', '»'), '&amp;', '&'),
                        '^[\t\n\x{0B}\f\r\pZ\x{85}]+|[\t\n\x{0B}\f\r\pZ\x{85}]+$', '', 'g'), '')
           ) AS cells
    FROM page_rows
    WHERE row_pos >= 0
),
daily_rows AS (
    SELECT sid, id, chain_url, complete, url, page_no, row_pos, fetched_at,
           cells[1] AS date, cells[2] AS generated, cells[3] AS efficiency, cells[4] AS exported,
           cells[5] AS peak_power, cells[6] AS peak_time, cells[7] AS conditions, cells[8] AS temperature,
           cells[9] AS comments
    FROM cell_rows WHERE kind = 'daily'
),
period_rows AS (
    SELECT sid, id, grain, chain_url, complete, url, page_no, row_pos, fetched_at,
           cells[1] AS period, cells[2] AS generated, cells[3] AS efficiency, cells[4] AS exported,
           cells[5] AS fit_credit, cells[6] AS low, cells[7] AS high, cells[8] AS average, cells[9] AS comments
    FROM cell_rows WHERE kind = 'period'
)
