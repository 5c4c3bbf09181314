-- uses: stays
SELECT imsi, "time", max(timelength) AS maxtime FROM stays GROUP BY ALL
