-- uses: accepted_ranges
SELECT r.*, CASE
    WHEN r.begin_num IS NULL OR r.end_num IS NULL THEN 'malformed'
    WHEN r.begin_num > r.end_num THEN 'reversed'
    WHEN a.begin_num IS NULL THEN 'overlap'
    ELSE 'accepted'
END AS verdict
FROM numbered_ranges r
LEFT JOIN accepted_ranges a ON a.begin_num = r.begin_num AND a.end_num = r.end_num
