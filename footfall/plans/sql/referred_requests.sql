-- uses: hits
SELECT line_id, http_referer, referer_domain FROM hits WHERE referer_domain IS NOT NULL
