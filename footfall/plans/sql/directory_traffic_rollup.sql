-- uses: hits
SELECT
    array_to_string(parts[:slashes], '/') || '/' AS directory,
    (slashes - 1)::INTEGER AS depth,
    count(*) AS hits,
    count(DISTINCT url) AS urls,
    count(DISTINCT remote_addr) AS unique_ips,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, unnest(range(1, len(parts))) AS slashes
    FROM (SELECT *, string_split(url, '/') AS parts FROM hits WHERE starts_with(url, '/'))
)
GROUP BY ALL
