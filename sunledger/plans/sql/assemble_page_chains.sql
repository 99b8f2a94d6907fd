WITH RECURSIVE {{pages}}
SELECT chain_url, url, page_no, kind, country_sid, sid, id, grain, fetched_at, complete FROM chain_pages
