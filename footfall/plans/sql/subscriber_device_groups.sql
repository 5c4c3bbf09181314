-- uses: records
WITH RECURSIVE uses AS (SELECT DISTINCT imsi, imei FROM records),
reach AS (
    SELECT imsi, imsi AS other FROM uses
    UNION
    SELECT reach.imsi, b.imsi
    FROM reach JOIN uses a ON a.imsi = other JOIN uses b ON b.imei = a.imei
)
SELECT
    reach.imsi, min(other) AS group_imsi,
    count(DISTINCT other) AS group_subscribers, count(DISTINCT imei) AS group_devices
FROM reach
JOIN uses ON uses.imsi = other
GROUP BY ALL
