-- uses: page_steps
WITH numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (
        PARTITION BY remote_addr ORDER BY ts, line_id
    ) AS visit
    FROM page_steps
), visits AS (
    SELECT
        first(url ORDER BY ts, line_id) AS url, count(*) AS n,
        epoch(max(ts)) - epoch(min(ts)) AS seconds
    FROM numbered
    GROUP BY remote_addr, visit
)
SELECT
    url, count(*) AS sessions, count(*) FILTER (n = 1) AS bounces,
    bounces / sessions AS bounce_rate, avg(seconds) AS avg_seconds
FROM visits
GROUP BY url
