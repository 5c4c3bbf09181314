-- uses: records
WITH roaming AS (
    SELECT f[1] AS imsi, try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS ts, nullif(f[2], '') AS imei
    FROM (SELECT string_split(line, chr(9)) AS f FROM roaming_feed)
    WHERE len(f) = 5 AND f[1] <> '' AND f[4] <> '' AND year(ts) > 0
        AND regexp_full_match(f[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
), seen AS (
    SELECT imsi, ts, imei FROM records UNION ALL FROM roaming
), changes AS (
    SELECT *, lag(imei) OVER in_order AS old_imei, lag(ts) OVER in_order AS left_at
    FROM (SELECT imsi, ts, max(imei) AS imei FROM seen WHERE imei IS NOT NULL GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY imsi ORDER BY ts)
    QUALIFY old_imei <> imei
), undoing AS (
    SELECT *
    FROM changes
    WINDOW in_order AS (PARTITION BY imsi ORDER BY ts)
    QUALIFY lag(old_imei) OVER in_order = imei
        AND epoch(ts) - epoch(lag(left_at) OVER in_order) <= 3600
)
SELECT imsi, ts::DATE AS day, count(*) AS "returns", min(ts) AS first_return
FROM undoing
GROUP BY ALL
