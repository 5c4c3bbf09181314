-- uses: words
SELECT word, count(*) AS occurrences, count(DISTINCT line_no) AS line_count
FROM words
GROUP BY word
