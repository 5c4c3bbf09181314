-- uses: records
SELECT imsi, lag(loc) OVER moves AS from_loc, loc AS to_loc, ts, lag(ts) OVER moves AS from_ts
FROM records
WINDOW moves AS (PARTITION BY imsi ORDER BY ts, loc)
QUALIFY from_loc <> to_loc AND epoch(ts) - epoch(lag(ts) OVER moves) <= 3600
