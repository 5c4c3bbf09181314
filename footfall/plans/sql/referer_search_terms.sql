-- uses: hits
WITH raw AS (
    SELECT remote_addr, [
        piece[3:]
        FOR piece IN string_split(
            regexp_extract(split_part(http_referer, '#', 1), '\?(.*)', 1), '&'
        )
        IF starts_with(piece, 'q=')
    ][1] AS encoded
    FROM hits
), decoded AS (
    SELECT remote_addr, translate(
        try(url_decode(replace(encoded, '+', ' '))),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS lowered
    FROM raw
    WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT
    trim(regexp_replace(lowered, ' +', ' ', 'g'), ' ') AS phrase,
    count(*) AS hits,
    count(DISTINCT remote_addr) AS unique_ips
FROM decoded
WHERE phrase <> ''
GROUP BY ALL
