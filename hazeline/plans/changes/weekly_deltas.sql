SELECT county, year, week, mean_aqi, lag(year) OVER series AS prev_year, lag(week) OVER series AS prev_week,
       mean_aqi - lag(mean_aqi) OVER series AS delta
FROM numbered_weeks
WINDOW series AS (PARTITION BY county ORDER BY year, week)
