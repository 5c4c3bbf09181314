-- uses: feed_lines
SELECT
    feed, file_date,
    CASE
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN field_count <> 5 THEN 'field_count'
        WHEN imsi IS NULL OR loc IS NULL THEN 'missing_id'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN ts::DATE < file_date THEN 'late'
        WHEN ts::DATE > file_date THEN 'future'
        ELSE 'ok'
    END AS verdict,
    count(*) AS total_lines,
    count(DISTINCT coalesce(line, '')) AS distinct_lines
FROM feed_lines
GROUP BY ALL
