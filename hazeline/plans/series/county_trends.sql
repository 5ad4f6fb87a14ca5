SELECT county, count(*) AS n_weeks, min(week_start) AS first_week, max(week_start) AS last_week,
       CASE WHEN count(DISTINCT mean_aqi) = 1 THEN 0
            ELSE regr_slope(mean_aqi, (week_start - DATE '1970-01-01') / 365.25)
       END AS slope_per_year
FROM unbroken_weeks
GROUP BY county
HAVING count(*) >= 52
