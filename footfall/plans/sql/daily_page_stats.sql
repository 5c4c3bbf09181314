-- uses: timed_hits
SELECT
    day, url,
    count(*) AS views,
    count(DISTINCT remote_addr) AS unique_ips,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes,
    max(file_date) AS last_file_date
FROM timed_hits
GROUP BY ALL
