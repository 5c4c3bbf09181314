-- uses: links
WITH RECURSIVE levels AS (
    SELECT 0 AS depth, ['/'] AS frontier, ['/'] AS seen
    UNION ALL
    SELECT depth + 1, fresh, seen || fresh
    FROM (
        SELECT depth, seen, (
            SELECT list(target) FROM (
                SELECT target FROM links WHERE source IN (SELECT unnest(frontier) FROM levels)
                EXCEPT
                SELECT unnest(seen) FROM levels
            )
        ) AS fresh
        FROM levels
    )
    WHERE fresh IS NOT NULL
), depths AS (SELECT unnest(frontier) AS url, depth FROM levels)
SELECT url, d.depth, (
    SELECT min(source)
    FROM links JOIN depths above ON above.url = source
    WHERE target = pages.url AND above.depth = d.depth - 1
) AS via_url
FROM (SELECT source AS url FROM links UNION SELECT target FROM links) pages
LEFT JOIN depths d USING (url)
