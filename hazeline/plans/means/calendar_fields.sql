WITH days AS (
    SELECT DISTINCT epoch_ms, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day,
           day + CAST(6 - dayofweek(day) AS INTEGER) AS saturday
    FROM readings
    WHERE epoch_ms IS NOT NULL
)
SELECT epoch_ms, day, upper(dayname(day)) AS weekday, upper(monthname(day)) AS month,
       CAST(year(day) AS INTEGER) AS year,
       CAST((dayofyear(saturday) + 6) // 7 AS INTEGER) AS week, CAST(year(saturday) AS INTEGER) AS week_year,
       CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(isoyear(day) AS INTEGER) AS iso_year
FROM days
