-- uses: timed_hits
SELECT strftime(ts, '%Y%m%d%H') AS hour, count(*) AS hits FROM timed_hits GROUP BY ALL
