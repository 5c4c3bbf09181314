-- uses: timed_hits
SELECT
    if(epoch(ts) - epoch(touch.ts) <= 604800, touch.host, '-') AS referer_domain,
    count(*) AS conversions,
    count(DISTINCT remote_addr) AS unique_ips
FROM (
    SELECT remote_addr, ts, url, status, last_value(
        if(referer_domain <> 'www.site.example', {'ts': ts, 'host': referer_domain}, NULL)
        IGNORE NULLS
    ) OVER (PARTITION BY remote_addr ORDER BY ts, line_id) AS touch
    FROM timed_hits
)
WHERE url = '/register/confirm' AND status = 200
GROUP BY ALL
