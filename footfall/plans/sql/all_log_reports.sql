-- uses: timed_hits, placed_hits
SELECT 'page_views' AS report, url AS report_key, count(*) AS metric FROM hits GROUP BY ALL
UNION ALL
SELECT 'unique_ips_by_url', url, count(DISTINCT remote_addr) FROM hits GROUP BY ALL
UNION ALL
SELECT 'hits_by_hour', strftime(ts, '%Y%m%d%H'), count(*) FROM timed_hits GROUP BY ALL
UNION ALL
SELECT 'hits_by_user_agent', http_user_agent, count(*) FROM hits GROUP BY ALL
UNION ALL
SELECT 'bytes_by_url', url, sum(body_bytes)::BIGINT
FROM hits WHERE body_bytes IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'unique_ips_by_referer', referer_domain, count(DISTINCT remote_addr)
FROM hits WHERE referer_domain IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hits_by_region', region, count(*) FROM placed_hits GROUP BY ALL
