-- uses: stays
SELECT * FROM stays
