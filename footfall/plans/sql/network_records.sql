-- uses: records
SELECT imsi, imei, loc, ts, url, day FROM records WHERE feed = 'network'
