-- uses: records
WITH marked AS (
    SELECT *, lag(loc) OVER moves = loc AND epoch(ts) - epoch(lag(ts) OVER moves) <= 3600 AS stayed
    FROM (SELECT DISTINCT imsi, ts, loc FROM records)
    WINDOW moves AS (PARTITION BY imsi ORDER BY ts, loc)
), numbered AS (
    SELECT *, count(*) FILTER (stayed IS NOT TRUE) OVER (
        PARTITION BY imsi ORDER BY ts, loc
    ) AS visit_no
    FROM marked
)
SELECT imsi, visit_no, loc, min(ts) AS arrived, max(ts) AS last_seen, count(*) AS sightings
FROM numbered
GROUP BY ALL
