-- uses: timely_hits
SELECT DISTINCT web_server, line, remote_addr, ts, url, status FROM timely_hits
