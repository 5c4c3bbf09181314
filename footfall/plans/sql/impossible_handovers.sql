-- uses: handovers, distances
SELECT
    imsi, from_loc, from_ts, to_loc, ts AS to_ts, km AS distance_km,
    km / nullif(epoch(ts - from_ts) / 3600, 0) AS speed_kmh
FROM handovers
JOIN distances USING (from_loc, to_loc)
WHERE km > 5 + 300 * epoch(ts - from_ts) / 3600
