-- uses: home_work
SELECT * FROM home_work
