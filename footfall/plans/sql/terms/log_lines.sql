SELECT
    line_id, web_server, file_date, line,
    coalesce(fields.remote_addr <> '', false) AS is_valid,
    unnest(CASE WHEN fields.remote_addr <> '' THEN fields END)
FROM (
    SELECT *, regexp_extract(
        line,
        '^([^\s\v]+) [^\s\v]+ ([^\s\v]+) \[([^\]]*)\] "([^\s\v]+) ([^\s\v]+)[^"]*" '
            || '(\d{3}) ([^\s\v]+) "([^"]*)" "([^"]*)"',
        ['remote_addr', 'remote_user', 'time_local', 'method', 'request', 'status',
         'body_bytes_sent', 'http_referer', 'http_user_agent']
    ) AS fields
    FROM access_log
)
