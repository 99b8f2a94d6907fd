SELECT * FROM pv_system WHERE country_sid = 0 AND post_code IS NULL
