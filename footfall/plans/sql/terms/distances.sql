WITH located AS (
    SELECT loc, radians(latitude) AS lat, radians(longitude) AS lon
    FROM stations
    WHERE loc <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND NOT isnan(latitude + longitude)
    QUALIFY row_number() OVER (PARTITION BY loc ORDER BY entry_id DESC) = 1
)
SELECT
    a.loc AS from_loc, b.loc AS to_loc,
    2 * 6371 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    ))) AS km
FROM located a, located b
