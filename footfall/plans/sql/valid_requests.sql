-- uses: hits
SELECT line_id, request, url FROM hits
