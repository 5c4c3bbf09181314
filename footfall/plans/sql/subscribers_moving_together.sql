-- uses: handovers
SELECT a.imsi AS imsi_a, b.imsi AS imsi_b, count(DISTINCT (from_loc, to_loc)) AS shared_routes
FROM handovers a
JOIN handovers b USING (from_loc, to_loc)
WHERE a.imsi < b.imsi AND abs(epoch(a.ts) - epoch(b.ts)) <= 300
GROUP BY ALL
HAVING shared_routes >= 3
