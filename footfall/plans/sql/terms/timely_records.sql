-- uses: records
SELECT * FROM records WHERE file_date - day BETWEEN 0 AND 2
