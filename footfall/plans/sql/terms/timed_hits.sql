-- uses: hits
SELECT *, ts::DATE AS day FROM hits WHERE ts IS NOT NULL
