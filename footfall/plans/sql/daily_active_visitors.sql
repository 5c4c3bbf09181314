-- uses: timed_hits
WITH visits AS (
    SELECT DISTINCT remote_addr, day, min(day) OVER (PARTITION BY remote_addr) AS first_day
    FROM timed_hits
)
SELECT
    d.day,
    count(*) FILTER (v.day = d.day) AS visitors,
    count(*) FILTER (first_day = d.day) AS new_visitors,
    count(DISTINCT remote_addr) AS visitors_7d
FROM (SELECT DISTINCT day FROM visits) d
JOIN visits v ON v.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
