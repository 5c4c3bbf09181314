-- uses: timely_hits
WITH gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts)) AS gap
    FROM timely_hits
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY remote_addr ORDER BY ts) AS visit
    FROM gaps
)
SELECT
    remote_addr, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM numbered
GROUP BY remote_addr, visit
