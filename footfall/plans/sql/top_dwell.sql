-- uses: stays
SELECT *
FROM stays
QUALIFY row_number() OVER (
    PARTITION BY imsi, loc ORDER BY timelength DESC NULLS LAST, "time" NULLS LAST
) <= 2
