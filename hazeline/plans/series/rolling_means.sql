WITH days AS (
    SELECT county, day, count(*) AS n_readings, sum(aqi) AS total FROM dated_readings GROUP BY ALL
)
SELECT county, day, n_readings, total / n_readings AS mean_aqi,
       sum(total) OVER short / sum(n_readings) OVER short AS mean_7d,
       sum(total) OVER long / sum(n_readings) OVER long AS mean_30d
FROM days
WINDOW short AS (PARTITION BY county ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY county ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)
