-- uses: placed_hits
SELECT line_id, remote_addr, ip_num, country, area, region FROM placed_hits
