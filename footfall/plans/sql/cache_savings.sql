-- uses: timed_hits
WITH RECURSIVE served AS MATERIALIZED (
    SELECT url, request, ts, body_bytes
    FROM timed_hits
    WHERE method = 'GET' AND status = 200 AND body_bytes >= 0
), fetches AS (
    SELECT request, min(ts) AS ts FROM served GROUP BY request
    UNION ALL
    SELECT request, min(served.ts)
    FROM fetches
    JOIN served USING (request)
    WHERE served.ts >= fetches.ts + INTERVAL 1 HOUR
    GROUP BY request
), judged AS (
    SELECT url, body_bytes,
        fetches.ts IS NULL OR row_number() OVER (
            PARTITION BY served.request, served.ts ORDER BY body_bytes DESC
        ) > 1 AS is_cached
    FROM served
    LEFT JOIN fetches USING (request, ts)
)
SELECT
    url,
    count(*) AS hits,
    count(*) FILTER (is_cached) AS cached_hits,
    sum(body_bytes)::BIGINT AS total_bytes,
    coalesce(sum(body_bytes) FILTER (is_cached), 0)::BIGINT AS saved_bytes
FROM judged
GROUP BY url
