-- uses: sound_ranges
SELECT a.*
FROM sound_ranges a
JOIN sound_ranges b ON a.begin_num <= b.end_num AND b.begin_num <= a.end_num
GROUP BY ALL
HAVING count(*) = 1
