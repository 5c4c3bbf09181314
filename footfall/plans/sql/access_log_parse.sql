-- uses: log_lines
SELECT
    line_id, is_valid, remote_addr, remote_user, time_local, method, request,
    status::INTEGER AS status, body_bytes_sent, http_referer, http_user_agent
FROM log_lines
