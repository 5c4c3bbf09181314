-- uses: accepted_ranges, usable_updates
WITH borders AS (
    SELECT unnest([begin_num, end_num + 1]) AS border FROM accepted_ranges
    UNION
    SELECT unnest([begin_num, end_num + 1]) FROM usable_updates
), pieces AS (
    SELECT border, lead(border) OVER (ORDER BY border) - 1 AS piece_end FROM borders
), layers AS (
    SELECT * FROM usable_updates
    UNION ALL BY NAME
    SELECT 'set' AS change_kind, * FROM accepted_ranges
), decided AS (
    SELECT *
    FROM pieces
    JOIN layers ON border BETWEEN begin_num AND end_num
    QUALIFY row_number() OVER (PARTITION BY border ORDER BY update_id DESC NULLS LAST) = 1
), marked AS (
    SELECT *, lag(piece_end) OVER (PARTITION BY country, area ORDER BY border)
        IS DISTINCT FROM border - 1 AS opens
    FROM decided
    WHERE change_kind = 'set'
)
SELECT min(border) AS begin_num, max(piece_end) AS end_num, country, area
FROM (SELECT *, sum(opens::INTEGER) OVER (ORDER BY border) AS run FROM marked)
GROUP BY run, country, area
