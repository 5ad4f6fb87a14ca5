WITH days AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY county ORDER BY day) AS INTEGER) AS streak
    FROM daily_peaks
    WHERE aqi > 100
)
SELECT county, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       max(aqi) AS peak_aqi, first(day ORDER BY aqi DESC, day) AS peak_day
FROM days
GROUP BY county, streak
