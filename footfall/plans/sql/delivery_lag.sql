-- uses: timed_hits, records
SELECT
    feed, (file_date - day)::INTEGER AS days_late, count(*) AS lines,
    max(arrived) AS arrived_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY file_date - day) AS arrived
    FROM (
        SELECT feed, file_date, day FROM records
        UNION ALL
        SELECT 'log', file_date, day FROM timed_hits
    )
)
GROUP BY ALL
