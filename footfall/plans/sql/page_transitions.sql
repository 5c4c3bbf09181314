-- uses: page_steps
SELECT
    from_url, url AS to_url,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability,
    avg(gap) AS avg_seconds
FROM page_steps
WHERE gap <= 1800
GROUP BY from_url, url
