energy_text AS (
    SELECT DISTINCT raw FROM (
        SELECT unnest([generated, exported]) AS raw FROM daily_rows
        UNION ALL
        SELECT unnest([generated, exported, low, high, average]) AS raw FROM period_rows
    ) WHERE raw IS NOT NULL
),
efficiency_text AS (
    SELECT DISTINCT raw FROM (
        SELECT efficiency AS raw FROM daily_rows UNION ALL SELECT efficiency AS raw FROM period_rows
    ) WHERE raw IS NOT NULL
),
quantities AS (
    SELECT raw,
           TRY_CAST(replace(regexp_extract(raw, '^\s*(-?\d[\d,]*(?:\.\d+)?)\s*([A-Za-z/]+)\s*$', 1), ',', '') AS DECIMAL(38,12)) AS number,
           regexp_extract(raw, '^\s*(-?\d[\d,]*(?:\.\d+)?)\s*([A-Za-z/]+)\s*$', 2) AS unit,
           regexp_matches(raw, '^\s*(-?\d[\d,]*(?:\.\d+)?)\s*([A-Za-z/]+)\s*$') AS ok
    FROM (SELECT raw FROM energy_text UNION SELECT raw FROM efficiency_text)
),
energy AS (
    SELECT q.raw,
           CASE WHEN ok THEN TRY_CAST(CASE unit WHEN 'Wh' THEN number * 0.001 WHEN 'kWh' THEN number
                                               WHEN 'MWh' THEN number * 1000 END AS DECIMAL(18,6)) END AS kwh,
           CASE WHEN ok THEN TRY_CAST(CASE unit WHEN 'Wh' THEN number * 0.01 WHEN 'kWh' THEN number
                                               WHEN 'MWh' THEN number * 1000 END AS DECIMAL(18,6)) END AS kwh_legacy
    FROM quantities q JOIN energy_text USING (raw)
),
efficiency AS (
    SELECT q.raw,
           CASE WHEN ok THEN TRY_CAST(CASE lower(unit) WHEN 'wh/kw' THEN number * 0.001 WHEN 'kwh/kw' THEN number
                                                      WHEN 'mwh/kw' THEN number * 1000 END AS DECIMAL(18,6)) END AS kwh_per_kw,
           CASE WHEN ok THEN TRY_CAST(CASE lower(unit) WHEN 'wh/kw' THEN number * 0.01 WHEN 'kwh/kw' THEN number
                                                      WHEN 'mwh/kw' THEN number * 1000 END AS DECIMAL(18,6)) END AS kwh_per_kw_legacy
    FROM quantities q JOIN efficiency_text USING (raw)
)
