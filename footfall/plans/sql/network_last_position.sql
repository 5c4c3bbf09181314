-- uses: records
WITH reports AS (
    SELECT *
    FROM records
    WHERE feed = 'position'
    QUALIFY row_number() OVER (PARTITION BY imsi, ts ORDER BY loc DESC, status DESC NULLS LAST) = 1
)
SELECT
    n.imsi, n.ts, n.loc, n.url, p.loc AS position_loc, p.status AS position_status,
    (epoch(n.ts) - epoch(p.ts))::BIGINT AS age_seconds
FROM (FROM records WHERE feed = 'network') n
ASOF LEFT JOIN reports p ON p.imsi = n.imsi AND n.ts >= p.ts
