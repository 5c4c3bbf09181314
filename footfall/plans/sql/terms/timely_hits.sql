-- uses: timed_hits
SELECT * FROM timed_hits WHERE file_date - day BETWEEN 0 AND 2
