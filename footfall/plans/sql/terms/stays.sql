SELECT
    nullif(f[1], '') AS imsi, nullif(f[2], '') AS loc, nullif(f[3], '') AS "time",
    CASE WHEN regexp_full_match(f[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(f[4]) AS DOUBLE)
    END AS timelength
FROM (SELECT string_split(line, '|') AS f FROM dwell_lines WHERE trim(line, ' ') <> '')
