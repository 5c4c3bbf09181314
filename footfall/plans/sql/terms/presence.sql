-- uses: records
SELECT
    imsi, loc, day, "time", ts,
    coalesce(
        lead(ts) OVER (PARTITION BY imsi, day, "time" ORDER BY ts, loc),
        day + to_hours("time"[4:5]::INTEGER)
    ) AS until,
    epoch(until) - epoch(ts) AS seconds
FROM records
