-- uses: presence, home_work
WITH roles AS (
    SELECT *,
        CASE loc WHEN home_loc THEN 'lives' WHEN work_loc THEN 'works' ELSE 'visits' END AS role
    FROM presence JOIN home_work USING (imsi)
)
SELECT
    loc,
    day,
    count(DISTINCT imsi) FILTER (role = 'lives') AS residents,
    count(DISTINCT imsi) FILTER (role = 'works') AS workers,
    count(DISTINCT imsi) FILTER (role = 'visits') AS visitors,
    coalesce(sum(seconds) FILTER (role = 'visits'), 0)::BIGINT AS visitor_seconds
FROM roles
GROUP BY loc, day
