-- uses: timed_hits
SELECT
    remote_addr,
    max(rate) AS peak_rate,
    first(ts ORDER BY rate DESC, ts) AS peak_at,
    count(*) FILTER (rate >= 20) AS burst_hits,
    count(*) AS hits
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY remote_addr ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING
    ) AS rate
    FROM timed_hits
)
GROUP BY remote_addr
HAVING peak_rate >= 20
