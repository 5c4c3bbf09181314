-- uses: hits
WITH firsts AS (SELECT min(url) AS first_url FROM hits GROUP BY remote_addr)
SELECT url, (SELECT count(*) FROM firsts WHERE first_url <= url) AS running_distinct
FROM (SELECT DISTINCT url FROM hits)
