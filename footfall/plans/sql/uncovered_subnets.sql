-- uses: placed_hits
SELECT
    (ip_num >> 24) || '.' || ((ip_num >> 16) % 256) || '.' || ((ip_num >> 8) % 256)
        || '.0/24' AS subnet,
    count(*) AS hits,
    count(DISTINCT ip_num) AS addresses,
    count(*) FILTER (disputed) AS disputed_hits
FROM (
    SELECT
        ip_num,
        EXISTS (FROM sound_ranges WHERE ip_num BETWEEN begin_num AND end_num) AS disputed
    FROM placed_hits
    WHERE NOT covered
)
GROUP BY ALL
