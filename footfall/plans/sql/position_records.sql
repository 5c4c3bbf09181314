-- uses: records
SELECT imsi, imei, status, loc, ts, day FROM records WHERE feed = 'position'
