WITH {{requests}}
SELECT * FROM wanted
