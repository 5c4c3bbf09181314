-- uses: hits, accepted_ranges
SELECT *, trim(country || ' ' || area, ' ') AS region
FROM (
    SELECT
        hits.*, begin_num IS NOT NULL AS covered,
        coalesce(country, 'unknown') AS country, coalesce(area, '') AS area
    FROM hits
    LEFT JOIN accepted_ranges ON ip_num BETWEEN begin_num AND end_num
    WHERE ip_num IS NOT NULL
)
