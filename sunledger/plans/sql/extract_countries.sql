WITH RECURSIVE {{pages}}, {{countries}}
SELECT sid, name FROM ext_countries
