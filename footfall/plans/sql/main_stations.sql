-- uses: presence
SELECT
    imsi, "time",
    row_number() OVER (
        PARTITION BY imsi, "time" ORDER BY timelength DESC, loc
    )::INTEGER AS position,
    loc, timelength,
    timelength / sum(timelength) OVER (PARTITION BY imsi, "time") AS share
FROM (SELECT imsi, "time", loc, sum(seconds) AS timelength FROM presence GROUP BY ALL)
QUALIFY position <= 2
