WITH RECURSIVE {{pages}}
SELECT url, fetch_id, fetched_at, html, kind FROM kinds
