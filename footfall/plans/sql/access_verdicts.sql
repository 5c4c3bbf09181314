-- uses: timely_records
SELECT n.imsi, n.ts, n.loc, CASE
    WHEN bool_or(p.loc = n.loc) THEN 'confirmed'
    WHEN count(p.loc) > 0 THEN 'conflict'
    ELSE 'unmatched'
END AS verdict
FROM (SELECT DISTINCT imsi, ts, loc FROM timely_records WHERE feed = 'network') n
LEFT JOIN (SELECT DISTINCT imsi, ts, loc FROM timely_records WHERE feed = 'position') p
    ON p.imsi = n.imsi AND p.ts BETWEEN n.ts - INTERVAL 300 SECOND AND n.ts + INTERVAL 300 SECOND
GROUP BY n.imsi, n.ts, n.loc
