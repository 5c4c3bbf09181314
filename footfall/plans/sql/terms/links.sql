-- uses: hits
SELECT DISTINCT regexp_extract(http_referer[25:], '^[^?#]*') AS source, url AS target
FROM hits
WHERE starts_with(http_referer, 'https://www.site.example/')
    AND NOT starts_with(url, '/static/') AND source <> target
