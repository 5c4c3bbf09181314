-- uses: timed_hits
SELECT *, hits / sum(hits) OVER (PARTITION BY day) AS share
FROM (
    SELECT
        day,
        coalesce(nullif(regexp_extract(http_user_agent, '^ *([^/ ]*)', 1), ''), '-') AS product,
        count(*) AS hits,
        count(DISTINCT remote_addr) AS unique_ips
    FROM timed_hits
    GROUP BY ALL
)
