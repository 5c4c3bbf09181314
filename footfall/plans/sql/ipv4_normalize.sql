-- uses: hits
WITH parts AS (
    SELECT DISTINCT remote_addr, ip_num, [
        CASE WHEN regexp_full_match(piece, '[+-]?\d+') THEN try_cast(piece AS INTEGER) & 255 END
        FOR piece IN string_split(remote_addr, '.') IF piece <> ''
    ] AS low_bits
    FROM hits
), lenient AS (
    SELECT *, [
        CASE WHEN list_count(low_bits[:i]) = i THEN low_bits[i] ELSE 0 END FOR i IN [1, 2, 3, 4]
    ]::BIGINT[] AS octets
    FROM parts
)
SELECT
    remote_addr, ip_num,
    (ip_num >> 24) || '.' || ((ip_num >> 16) % 256) || '.' || ((ip_num >> 8) % 256)
        || '.' || (ip_num % 256) AS ip_text,
    list_reduce(octets, lambda n, octet: n * 256 + octet) AS lenient_num,
    array_to_string(octets, '.') AS lenient_text
FROM lenient
