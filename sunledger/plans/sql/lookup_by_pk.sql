SELECT pk, sid, country_sid, id, name FROM pv_system
WHERE pk IN (0, 1, 2, 3, 5, 8, 13, 1000000001, 1000000002)
