-- uses: placed_hits
SELECT region, count(*) AS hits FROM placed_hits GROUP BY ALL
