-- uses: timely_hits
SELECT
    strftime(ts, '%Y%m%d%H') AS hour,
    count(*) AS hits,
    count(*) FILTER (status >= 400) AS errors,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM timely_hits
GROUP BY ALL
