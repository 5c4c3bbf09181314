-- uses: bound_numbers
SELECT DISTINCT
    update_id, change_kind, b.num AS begin_num, e.num AS end_num,
    coalesce(country, '') AS country, coalesce(area, '') AS area
FROM ip_range_updates
JOIN bound_numbers b ON b.ip = begin_ip
JOIN bound_numbers e ON e.ip = end_ip
WHERE e.num - b.num >= 0 AND change_kind IN ('set', 'delete')
