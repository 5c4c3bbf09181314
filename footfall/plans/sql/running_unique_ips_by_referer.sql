-- uses: hits
WITH firsts AS (SELECT min(referer_domain) AS first_domain FROM hits GROUP BY remote_addr)
SELECT
    referer_domain,
    (SELECT count(*) FROM firsts WHERE first_domain <= referer_domain) AS running_distinct
FROM (SELECT DISTINCT referer_domain FROM hits WHERE referer_domain IS NOT NULL)
