-- uses: handovers
SELECT
    from_loc, to_loc, count(*) AS handovers, count(DISTINCT imsi) AS subscribers,
    count(*) FILTER (undone) AS quick_returns
FROM (
    SELECT *, lead(from_loc) OVER moves = to_loc AND lead(to_loc) OVER moves = from_loc
        AND epoch(lead(ts) OVER moves) - epoch(ts) <= 60 AS undone
    FROM handovers
    WINDOW moves AS (PARTITION BY imsi ORDER BY ts, to_loc)
)
GROUP BY ALL
