-- uses: records
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY imsi ORDER BY ts, loc)
            - row_number() OVER (PARTITION BY imsi, loc ORDER BY ts) AS island
    FROM (SELECT DISTINCT imsi, ts, loc, "time" FROM records)
), stops AS (
    SELECT imsi, loc, min(ts) AS arrived, max(ts) AS departed, max_by("time", ts) AS "time"
    FROM islands
    GROUP BY imsi, loc, island
    HAVING epoch(departed) - epoch(arrived) >= 1800
), legs AS (
    SELECT
        imsi, "time", loc AS from_loc, lead(loc) OVER journey AS to_loc,
        epoch(lead(arrived) OVER journey) - epoch(departed) AS seconds
    FROM stops
    WINDOW journey AS (PARTITION BY imsi ORDER BY arrived)
)
SELECT
    from_loc, to_loc, "time",
    count(*) AS trips, count(DISTINCT imsi) AS subscribers, avg(seconds) AS avg_seconds
FROM legs
WHERE from_loc <> to_loc AND seconds <= 6 * 3600
GROUP BY ALL
