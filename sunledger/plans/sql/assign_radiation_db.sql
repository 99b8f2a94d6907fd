SELECT pk, sid, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
            WHEN longitude > 17 AND longitude < 51 AND latitude - 17.6 > 51 THEN 'pvgis-sarah2'
            WHEN longitude > 65 AND longitude < 120 AND latitude > -35 THEN 'pvgis-sarah'
            WHEN longitude > -140 AND longitude < -35 AND latitude > -20 AND latitude < 60 THEN 'pvgis-nsrdb'
            ELSE 'pvgis-era5' END AS raddatabase
FROM pv_system
