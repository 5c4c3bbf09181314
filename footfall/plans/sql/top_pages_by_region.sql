-- uses: placed_hits
SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY views DESC, url)::INTEGER AS position,
    url, views,
    views / sum(views) OVER (PARTITION BY region) AS share
FROM (SELECT region, url, count(*) AS views FROM placed_hits GROUP BY ALL)
QUALIFY position <= 10
