-- uses: log_lines
SELECT
    * REPLACE (status::INTEGER AS status),
    CASE WHEN request LIKE '?%' THEN request ELSE split_part(request, '?', 1) END AS url,
    CASE WHEN regexp_full_match(
        split_part(time_local, ' ', 1),
        '\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2}'
    ) AND time_local[8:11] <> '0000' THEN try_strptime(time_local[:20], '%d/%b/%Y:%H:%M:%S')
    END AS ts,
    CASE WHEN regexp_full_match(body_bytes_sent, '[+-]?\d+')
        THEN try_cast(body_bytes_sent AS INTEGER)::BIGINT
    END AS body_bytes,
    nullif(nullif(
        regexp_extract(
            regexp_replace(http_referer, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^/:?#]*'
        ),
    '-'), '') AS referer_domain,
    CASE WHEN regexp_full_match(remote_addr, '\d{1,3}(\.\d{1,3}){3}')
            AND list_max(try_cast(string_split(remote_addr, '.') AS BIGINT[])) <= 255
        THEN list_reduce(string_split(remote_addr, '.')::BIGINT[], lambda n, octet: n * 256 + octet)
    END AS ip_num
FROM log_lines
WHERE is_valid
