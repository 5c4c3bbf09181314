-- uses: words
SELECT word, count(*) AS occurrences FROM words GROUP BY word
