-- uses: presence
SELECT
    imsi,
    first(loc ORDER BY spent DESC, loc) FILTER (NOT working) AS home_loc,
    max(spent) FILTER (NOT working) AS home_seconds,
    first(loc ORDER BY spent DESC, loc) FILTER (working) AS work_loc,
    max(spent) FILTER (working) AS work_seconds
FROM (
    SELECT imsi, loc, "time" = '09-17' AS working, sum(seconds)::BIGINT AS spent
    FROM presence
    GROUP BY ALL
)
GROUP BY imsi
