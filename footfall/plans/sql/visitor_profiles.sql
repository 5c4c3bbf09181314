-- uses: timed_hits
SELECT
    remote_addr,
    min(ts) AS first_seen,
    first(url ORDER BY ts, line_id) AS first_url,
    first(referer_domain ORDER BY ts, line_id) AS first_referer,
    max(ts) AS last_seen,
    last(http_user_agent ORDER BY ts, line_id) AS last_agent,
    count(*) AS hits,
    count(DISTINCT day) AS active_days
FROM timed_hits
GROUP BY remote_addr
