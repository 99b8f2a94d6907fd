WITH RECURSIVE {{pages}}
SELECT url, next_url FROM links
