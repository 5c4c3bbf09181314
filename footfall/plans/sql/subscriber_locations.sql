-- uses: records
SELECT imsi, loc, imei, min(ts) OVER (PARTITION BY imsi) AS first_seen, ts AS last_seen
FROM records
WHERE day <= file_date
QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY ts DESC, loc DESC, imei DESC NULLS LAST) = 1
