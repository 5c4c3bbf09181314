-- uses: hits
SELECT
    line_id, web_server, remote_addr, ts, ts::DATE AS day, url, status, body_bytes,
    referer_domain, http_user_agent
FROM hits
