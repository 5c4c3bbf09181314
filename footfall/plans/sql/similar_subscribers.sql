-- uses: records
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY imsi) AS size
    FROM (SELECT DISTINCT imsi, loc FROM records)
    QUALIFY size >= 3
)
SELECT
    a.imsi AS imsi_a, b.imsi AS imsi_b, count(*) AS shared_stations,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a
JOIN members b ON a.loc = b.loc AND a.imsi < b.imsi
GROUP BY a.imsi, b.imsi, a.size, b.size
HAVING similarity >= 0.6
