-- uses: home_work
SELECT
    home_loc, work_loc, count(*) AS subscribers,
    count(*) / sum(count(*)) OVER (PARTITION BY home_loc) AS share
FROM home_work
WHERE home_loc IS NOT NULL AND work_loc IS NOT NULL
GROUP BY home_loc, work_loc
