SELECT ip, list_reduce(string_split(ip, '.')::BIGINT[], lambda n, octet: n * 256 + octet) AS num
FROM (
    SELECT unnest([begin_ip, end_ip]) AS ip FROM ip_ranges
    UNION
    SELECT unnest([begin_ip, end_ip]) FROM ip_range_updates
)
WHERE regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
    AND list_max(try_cast(string_split(ip, '.') AS BIGINT[])) <= 255
