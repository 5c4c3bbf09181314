-- uses: hits
SELECT
    url,
    count(*) AS views,
    count(DISTINCT remote_addr) AS unique_ips,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM hits
GROUP BY url
