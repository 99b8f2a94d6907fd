WITH RECURSIVE {{pages}}, {{countries}}, {{listings}}
SELECT country_sid, sid, legacy_id AS id, name, url, page_no, row_pos, fetched_at FROM listings
