-- uses: timed_hits
WITH gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts, line_id)) AS gap
    FROM timed_hits
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (
        PARTITION BY remote_addr ORDER BY ts, line_id
    ) AS visit
    FROM gaps
)
SELECT
    remote_addr, min(ts) AS session_start, max(ts) AS session_end,
    count(*) AS hits, count(DISTINCT url) AS urls,
    first(url ORDER BY ts, line_id) AS entry_url, last(url ORDER BY ts, line_id) AS exit_url
FROM numbered
GROUP BY remote_addr, visit
