-- uses: hits
SELECT
    translate(referer_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    count(*) AS hits,
    count(DISTINCT url) AS files,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM hits
WHERE starts_with(url, '/static/') AND host <> 'www.site.example'
GROUP BY ALL
