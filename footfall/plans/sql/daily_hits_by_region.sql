-- uses: placed_hits
SELECT ts::DATE AS day, region, count(*) AS hits FROM placed_hits WHERE ts IS NOT NULL GROUP BY ALL
