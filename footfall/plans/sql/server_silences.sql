-- uses: timed_hits
WITH dated AS (
    SELECT web_server, ts
    FROM timed_hits
    WHERE day BETWEEN (SELECT min(file_date) - 365 FROM timed_hits) AND file_date
), span AS (
    SELECT min(ts) AS opens, max(ts) AS closes FROM dated
), neighbours AS (
    SELECT web_server, lag(ts) OVER (PARTITION BY web_server ORDER BY ts) AS earlier, ts AS later
    FROM timed_hits
    UNION ALL
    SELECT web_server, max(ts), NULL FROM timed_hits GROUP BY web_server
), gaps AS (
    SELECT
        web_server,
        if(earlier >= opens, earlier, NULL) AS last_hit,
        if(later <= closes, later, NULL) AS next_hit,
        coalesce(last_hit, opens) AS since,
        coalesce(next_hit, closes) AS until,
        (epoch(until) - epoch(since))::BIGINT AS silent_seconds
    FROM neighbours, span
    WHERE silent_seconds > 7200
), hours AS (
    SELECT greatest(hour, opens) AS since, least(hour + INTERVAL 1 HOUR, closes) AS until
    FROM span, generate_series(date_trunc('hour', opens), closes, INTERVAL 1 HOUR) series(hour)
), rates AS (
    SELECT web_server, hour(ts) AS hour, count(*) / nullif(any_value(seconds), 0) AS per_second
    FROM dated
    JOIN (
        SELECT hour(since) AS of_day, sum(epoch(until) - epoch(since)) AS seconds
        FROM hours
        GROUP BY ALL
    ) ON of_day = hour(ts)
    GROUP BY ALL
)
SELECT
    gaps.web_server, last_hit, next_hit, silent_seconds,
    coalesce(sum(
        per_second
        * (epoch(least(gaps.until, hours.until)) - epoch(greatest(gaps.since, hours.since)))
    ), 0) AS expected_hits
FROM gaps
JOIN hours ON hours.since < gaps.until AND gaps.since < hours.until
LEFT JOIN rates
    ON rates.web_server IS NOT DISTINCT FROM gaps.web_server AND rates.hour = hour(hours.since)
GROUP BY ALL
