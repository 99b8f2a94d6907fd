WITH ready AS (
    SELECT *, coalesce(inverter_size, 0) <> 0 AS grid FROM pv_system
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND size IS NOT NULL AND tilt IS NOT NULL
),
plain AS (
    SELECT pk, sid, grid,
           regexp_replace(regexp_replace(CAST(CAST(latitude AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS lat,
           regexp_replace(regexp_replace(CAST(CAST(longitude AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS lon,
           regexp_replace(regexp_replace(CAST(CAST(size AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS peak,
           regexp_replace(regexp_replace(CAST(CAST(tilt AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS angle,
           CASE WHEN longitude > 17 AND longitude < 51 AND latitude - 17.6 > 51 THEN 'pvgis-sarah2'
                WHEN longitude > 65 AND longitude < 120 AND latitude > -35 THEN 'pvgis-sarah'
                WHEN longitude > -140 AND longitude < -35 AND latitude > -20 AND latitude < 60 THEN 'pvgis-nsrdb'
                ELSE 'pvgis-era5' END AS db
    FROM ready
)
SELECT pk, sid, CASE WHEN grid THEN 'PVcalc' ELSE 'SHScalc' END AS endpoint,
       'https://estimate.example/api/' || CASE WHEN grid THEN 'PVcalc' ELSE 'SHScalc' END
       || '?lat=' || lat || '&lon=' || lon || '&peakpower=' || peak || '&raddatabase=' || db
       || '&angle=' || angle || '&aspect=0&outputformat=json' AS url
FROM plain
