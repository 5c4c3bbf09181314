-- uses: timely_hits
SELECT
    web_server,
    time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start,
    count(*) AS hits,
    count(*) FILTER (status >= 500) AS errors
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely_hits)
GROUP BY ALL
HAVING errors >= 3 AND errors * 5 >= count(*)
