SELECT * FROM pv_system
