-- uses: hits
SELECT referer_domain, count(DISTINCT remote_addr) AS unique_ips
FROM hits
WHERE referer_domain IS NOT NULL
GROUP BY ALL
