-- uses: timed_hits
WITH cohorts AS (SELECT remote_addr, min(day) AS cohort_day FROM timed_hits GROUP BY ALL),
sizes AS (SELECT cohort_day, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT
    cohort_day, (day - cohort_day)::INTEGER AS days_since,
    count(DISTINCT remote_addr) AS visitors, visitors / size AS retention
FROM timed_hits JOIN cohorts USING (remote_addr) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_since, size
