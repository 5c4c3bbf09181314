-- uses: hits
SELECT line_id, body_bytes_sent, body_bytes FROM hits WHERE body_bytes IS NOT NULL
