-- uses: hits
SELECT url, sum(body_bytes)::BIGINT AS total_bytes
FROM hits
WHERE body_bytes IS NOT NULL
GROUP BY url
