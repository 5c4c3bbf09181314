-- uses: timed_hits
SELECT line_id, ts, strftime(ts, '%Y%m%d%H') AS hour FROM timed_hits
