-- uses: timed_hits
WITH home AS (
    SELECT *, bool_or(url = '/') OVER (PARTITION BY remote_addr, day ORDER BY ts, line_id) AS stage1
    FROM timed_hits
), form AS (
    SELECT *, bool_or(stage1 AND url = '/register') OVER (
        PARTITION BY remote_addr, day ORDER BY ts, line_id
    ) AS stage2
    FROM home
)
SELECT
    day,
    count(DISTINCT remote_addr) AS reached_home,
    count(DISTINCT remote_addr) FILTER (stage2) AS reached_form,
    count(DISTINCT remote_addr) FILTER (stage2 AND url = '/register/confirm') AS reached_confirm
FROM form
WHERE stage1
GROUP BY day
