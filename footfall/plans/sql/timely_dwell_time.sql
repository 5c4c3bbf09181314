-- uses: timely_records
SELECT day, imsi, loc, "time", sum(epoch(until) - epoch(ts)) AS timelength
FROM (
    SELECT *, coalesce(
        lead(ts) OVER (PARTITION BY imsi, day, "time" ORDER BY ts, loc),
        day + to_hours("time"[4:5]::INTEGER)
    ) AS until
    FROM timely_records
)
GROUP BY ALL
