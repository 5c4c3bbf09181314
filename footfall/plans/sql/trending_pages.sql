-- uses: timed_hits
WITH audience AS (SELECT day, url, count(DISTINCT remote_addr) AS ips FROM timed_hits GROUP BY ALL),
gains AS (
    SELECT a.day, a.url, a.ips AS unique_ips, coalesce(b.ips, 0) AS previous_ips,
        unique_ips - previous_ips AS gain
    FROM audience a
    LEFT JOIN audience b ON b.url = a.url AND b.day = a.day - 1
)
SELECT
    day, row_number() OVER (PARTITION BY day ORDER BY gain DESC, url)::INTEGER AS position,
    url, unique_ips, previous_ips, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 10
