-- uses: timed_hits
WITH sized AS (SELECT * FROM timed_hits WHERE body_bytes IS NOT NULL),
intervals AS (
    SELECT day, unnest(range(day, day + 1, INTERVAL 5 MINUTE)) AS opens
    FROM (SELECT DISTINCT day FROM sized)
), loads AS (
    SELECT intervals.day, opens, coalesce(sum(body_bytes), 0)::BIGINT AS bytes
    FROM intervals
    LEFT JOIN sized ON time_bucket(INTERVAL 5 MINUTE, ts) = opens
    GROUP BY ALL
)
SELECT
    day,
    sum(bytes)::BIGINT AS total_bytes,
    max(bytes) AS peak_bytes,
    first(opens ORDER BY bytes DESC, opens) AS peak_start,
    list(bytes ORDER BY bytes)[274] AS p95_bytes
FROM loads
GROUP BY day
