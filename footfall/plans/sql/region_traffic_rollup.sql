-- uses: placed_hits
SELECT
    CASE grouping(country, area) WHEN 0 THEN 'area' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country, area,
    count(*) AS hits,
    count(DISTINCT remote_addr) AS unique_ips,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM placed_hits
GROUP BY ROLLUP (country, area)
