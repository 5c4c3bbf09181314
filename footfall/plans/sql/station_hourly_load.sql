-- uses: records
SELECT
    loc, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (feed = 'position') AS position_records,
    count(*) FILTER (feed = 'network') AS network_records,
    count(DISTINCT imsi) AS subscribers,
    count(DISTINCT imei) AS devices
FROM records
GROUP BY ALL
