-- uses: hits
SELECT
    l.file_date, l.web_server,
    count(*) AS total_lines,
    count(*) - count(h.line_id) AS invalid_lines,
    count(h.line_id) - count(ts) AS bad_time,
    count(h.line_id) - count(body_bytes) AS bad_size,
    count(h.line_id) - count(ip_num) AS bad_address,
    count(*) FILTER (ts::DATE < l.file_date) AS late_hits,
    count(*) FILTER (copy_no > 1) AS repeated_hits
FROM access_log l
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY web_server, line ORDER BY line_id) AS copy_no
    FROM hits
) h ON h.line_id = l.line_id
GROUP BY ALL
