-- uses: numbered_ranges
SELECT DISTINCT begin_num, end_num, country, area FROM numbered_ranges WHERE begin_num <= end_num
