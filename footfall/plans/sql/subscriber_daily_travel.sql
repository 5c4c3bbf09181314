-- uses: records, distances
WITH seen AS (
    SELECT *, lag(loc) OVER (PARTITION BY imsi, day ORDER BY ts, loc) AS previous
    FROM (SELECT DISTINCT imsi, day, ts, loc FROM records)
    WHERE loc IN (SELECT from_loc FROM distances)
), mains AS (
    SELECT imsi, day, loc AS main_loc
    FROM seen
    GROUP BY imsi, day, loc
    QUALIFY row_number() OVER (PARTITION BY imsi, day ORDER BY count(*) DESC, loc) = 1
)
SELECT
    imsi, day, count(DISTINCT loc) AS station_count, coalesce(sum(step.km), 0) AS path_km,
    main_loc, sqrt(avg(spread.km ** 2)) AS radius_km
FROM seen
JOIN mains USING (imsi, day)
JOIN distances spread ON spread.from_loc = main_loc AND spread.to_loc = loc
LEFT JOIN distances step ON step.from_loc = previous AND step.to_loc = loc
GROUP BY imsi, day, main_loc
