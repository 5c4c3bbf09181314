-- uses: placed_hits
WITH referers AS (
    SELECT url, referer_domain AS top_referer
    FROM hits
    WHERE referer_domain <> 'www.site.example'
    GROUP BY url, referer_domain
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, referer_domain) = 1
), regions AS (
    SELECT url, region AS top_region
    FROM placed_hits
    GROUP BY url, region
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, region) = 1
), figures AS (
    SELECT
        url,
        count(*) AS views,
        count(DISTINCT remote_addr) AS unique_ips,
        coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes,
        count(*) FILTER (status >= 400) / count(*) AS error_rate
    FROM hits
    GROUP BY url
)
SELECT * FROM figures LEFT JOIN referers USING (url) LEFT JOIN regions USING (url)
