WITH RECURSIVE {{pages}}
SELECT chain_url, kind, sid, country_sid, pages, reason, missing_url FROM chains WHERE reason IS NOT NULL
