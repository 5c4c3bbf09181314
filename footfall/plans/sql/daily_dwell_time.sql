-- uses: presence
SELECT day, imsi, loc, "time", sum(seconds) AS timelength FROM presence GROUP BY ALL
