-- uses: words
SELECT file_name, word FROM words
