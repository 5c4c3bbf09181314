SELECT
    feed, file_date, line, len(f) AS field_count,
    nullif(f[1], '') AS imsi, nullif(f[2], '') AS imei, nullif(f[loc_at], '') AS loc,
    CASE WHEN regexp_full_match(f[loc_at + 1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
            AND NOT starts_with(f[loc_at + 1], '0000')
        THEN try_strptime(f[loc_at + 1], '%Y-%m-%d %H:%M:%S')
    END AS ts,
    CASE WHEN feed = 'position' AND regexp_full_match(f[3], '[+-]?\d+')
        THEN try_cast(f[3] AS INTEGER)
    END AS status,
    CASE WHEN feed = 'network' THEN nullif(f[5], '') END AS url
FROM (
    SELECT 'position' AS feed, 4 AS loc_at, *, string_split(line, chr(9)) AS f FROM position_feed
    UNION ALL
    SELECT 'network', 3, *, string_split(line, chr(9)) FROM network_feed
)
