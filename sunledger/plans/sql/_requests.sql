countries AS (
    SELECT DISTINCT sid FROM pv_country WHERE sid IS NOT NULL
    UNION ALL
    SELECT range AS sid FROM range(0, 257) WHERE NOT EXISTS (SELECT 1 FROM pv_country WHERE sid IS NOT NULL)
),
pairs AS (SELECT DISTINCT sid, id FROM pv_system WHERE sid IS NOT NULL),
sids AS (SELECT DISTINCT sid FROM pairs),
wanted AS (
SELECT 'https://pv.example/ladder.jsp?f=1&country=' || sid AS url, 'ranking' AS kind, sid AS country_sid,
       CAST(NULL AS BIGINT) AS sid, CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS grain FROM countries
UNION ALL
SELECT 'https://pv.example/display.jsp?sid=' || sid, 'specs', NULL, sid, NULL, NULL FROM sids
UNION ALL
SELECT 'https://pv.example/listmap.jsp?sid=' || sid, 'map', NULL, sid, NULL, NULL FROM sids
UNION ALL
SELECT 'https://pv.example/list.jsp?id=' || id || '&sid=' || sid, 'daily', NULL, sid, id, NULL
FROM pairs WHERE id IS NOT NULL
UNION ALL
SELECT 'https://pv.example/aggregate.jsp?id=' || id || '&sid=' || sid || '&t=' || g, 'period', NULL, sid, id, g
FROM pairs, (SELECT unnest(['w', 'm', 'y']) AS g) WHERE id IS NOT NULL
)
