-- uses: hits
SELECT url, count(DISTINCT remote_addr) AS unique_ips FROM hits GROUP BY url
