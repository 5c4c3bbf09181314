-- uses: placed_hits, usable_updates
SELECT old_region, new_region, count(*) AS hits, count(DISTINCT remote_addr) AS unique_ips
FROM (
    SELECT
        remote_addr, region AS old_region,
        if(change_kind = 'set', trim(u.country || ' ' || u.area, ' '), 'unknown') AS new_region
    FROM placed_hits
    JOIN usable_updates u ON ip_num BETWEEN begin_num AND end_num
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY update_id DESC) = 1
)
WHERE old_region <> new_region
GROUP BY ALL
