-- uses: hits
SELECT url, count(*) AS views FROM hits GROUP BY url
