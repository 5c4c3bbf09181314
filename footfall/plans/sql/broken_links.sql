-- uses: hits
SELECT
    regexp_extract(http_referer[25:], '^[^?#]*') AS from_url, url AS to_url,
    count(*) AS hits,
    count(*) FILTER (status IN (404, 410)) AS failures,
    count(DISTINCT remote_addr) FILTER (status IN (404, 410)) AS failed_ips,
    failures / count(*) AS failure_rate
FROM hits
WHERE starts_with(http_referer, 'https://www.site.example/')
GROUP BY from_url, to_url
HAVING failures > 0
