-- uses: hits
SELECT
    url, n AS sized_hits,
    sizes[ceil(50 * n / 100)::BIGINT] AS p50_bytes,
    sizes[ceil(95 * n / 100)::BIGINT] AS p95_bytes,
    sizes[ceil(99 * n / 100)::BIGINT] AS p99_bytes,
    sizes[n] AS max_bytes
FROM (
    SELECT url, count(*) AS n, list(body_bytes ORDER BY body_bytes) AS sizes
    FROM hits
    WHERE body_bytes IS NOT NULL
    GROUP BY url
)
