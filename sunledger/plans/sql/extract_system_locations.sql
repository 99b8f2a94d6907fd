WITH RECURSIVE {{pages}}, {{maps}}
SELECT * FROM map_rows
