WITH days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS g(d)
)
SELECT date_day,
       CAST(year(date_day) AS BIGINT) AS year_num,
       CAST(quarter(date_day) AS BIGINT) AS quarter_num,
       CAST(month(date_day) AS BIGINT) AS month_num,
       strftime(date_day, '%Y-%m') AS year_month,
       CAST(day(date_day) AS BIGINT) AS day_num,
       CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week_num,
       dayofweek(date_day) + 1 IN (1, 7) AS is_weekend
FROM days
