-- uses: records
WITH sites AS (
    SELECT
        loc, "time",
        translate(
            regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^/:?#]*'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        count(DISTINCT imsi) AS subscribers,
        count(*) AS accesses
    FROM records
    WHERE host <> ''
    GROUP BY ALL
)
SELECT
    loc, "time",
    row_number() OVER (
        PARTITION BY loc, "time" ORDER BY subscribers DESC, accesses DESC, host
    )::INTEGER AS position,
    host, subscribers, accesses
FROM sites
QUALIFY position <= 3
