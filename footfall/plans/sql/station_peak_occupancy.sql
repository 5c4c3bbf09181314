-- uses: presence
WITH spans AS (SELECT * FROM presence WHERE seconds > 0),
crowds AS (
    SELECT a.loc, a.day, a.imsi, a.ts, a.seconds, count(*) AS present
    FROM spans a
    JOIN spans b ON b.loc = a.loc AND b.day = a.day AND b.ts <= a.ts AND a.ts < b.until
    GROUP BY ALL
)
SELECT
    loc, day, max(present) AS peak_subscribers, first(ts ORDER BY present DESC, ts) AS peak_at,
    sum(seconds)::BIGINT AS subscriber_seconds
FROM crowds
GROUP BY ALL
