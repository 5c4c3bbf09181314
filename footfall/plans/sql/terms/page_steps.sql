-- uses: timed_hits
SELECT *, lag(url) OVER clicks AS from_url, epoch(ts) - epoch(lag(ts) OVER clicks) AS gap
FROM timed_hits
WHERE NOT starts_with(url, '/static/')
WINDOW clicks AS (PARTITION BY remote_addr ORDER BY ts, line_id)
