-- uses:
-- One row per day from 2020-01-01 up to, not including, 2030-12-31.
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_sk, d AS date
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))
