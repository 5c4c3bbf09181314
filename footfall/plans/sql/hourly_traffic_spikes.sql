-- uses: timed_hits
WITH hours AS (
    SELECT unnest(range(min(file_date), max(file_date) + 1, INTERVAL 1 HOUR)) AS hour_start
    FROM access_log
), series AS (
    SELECT hour_start, count(ts) AS hits
    FROM hours
    LEFT JOIN timed_hits ON date_trunc('hour', ts) = hour_start
    GROUP BY ALL
), compared AS (
    SELECT *, if(count(*) OVER week = 7, median(hits) OVER week, NULL)::BIGINT AS baseline
    FROM series
    WINDOW week AS (
        PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE
    WHEN baseline IS NULL THEN NULL
    WHEN hits > 3 * baseline THEN 'spike'
    WHEN 3 * hits < baseline THEN 'drop'
    ELSE 'normal'
END AS flag
FROM compared
