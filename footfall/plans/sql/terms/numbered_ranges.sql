-- uses: bound_numbers
SELECT
    begin_ip, end_ip, coalesce(country, '') AS country, coalesce(area, '') AS area,
    b.num AS begin_num, e.num AS end_num
FROM ip_ranges
LEFT JOIN bound_numbers b ON b.ip = begin_ip
LEFT JOIN bound_numbers e ON e.ip = end_ip
