-- uses:
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_sk, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       strftime(d, '%A') AS day_name, strftime(d, '%B') AS month_name,
       dayofweek(d) IN (0, 6) AS is_weekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))
