-- uses: handovers, distances
SELECT
    from_loc AS loc,
    (row_number() OVER (PARTITION BY from_loc ORDER BY round(1000 * km), to_loc))::INT AS position,
    to_loc AS neighbour_loc,
    round(1000 * km)::BIGINT AS distance_m,
    coalesce(moves, 0) AS handovers
FROM distances
LEFT JOIN (SELECT from_loc, to_loc, count(*) AS moves FROM handovers GROUP BY ALL)
    USING (from_loc, to_loc)
WHERE from_loc <> to_loc
QUALIFY position <= 5
