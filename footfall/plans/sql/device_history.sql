-- uses: records
WITH swaps AS (
    SELECT imsi, ts, imei
    FROM (SELECT imsi, ts, max(imei) AS imei FROM records WHERE imei IS NOT NULL GROUP BY ALL)
    QUALIFY lag(imei) OVER (PARTITION BY imsi ORDER BY ts) IS DISTINCT FROM imei
)
SELECT
    imsi, row_number() OVER in_order AS version, imei,
    ts AS valid_from, lead(ts) OVER in_order AS valid_to
FROM swaps
WINDOW in_order AS (PARTITION BY imsi ORDER BY ts)
