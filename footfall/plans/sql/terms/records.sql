-- uses: feed_lines
SELECT
    *, ts::DATE AS day,
    CASE WHEN hour(ts) < 9 THEN '00-09' WHEN hour(ts) < 17 THEN '09-17' ELSE '17-24' END AS "time"
FROM feed_lines
WHERE field_count = 5 AND imsi IS NOT NULL AND loc IS NOT NULL AND ts IS NOT NULL
