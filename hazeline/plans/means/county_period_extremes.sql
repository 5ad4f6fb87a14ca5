WITH means AS (
    SELECT county, 'weekday' AS unit, upper(dayname(day)) AS period, sum(aqi) / count(*) AS mean_aqi
    FROM dated_readings GROUP BY ALL
    UNION ALL
    SELECT county, 'month', upper(monthname(day)), sum(aqi) / count(*) FROM dated_readings GROUP BY ALL
)
SELECT county, unit,
       first(period ORDER BY mean_aqi, period) AS lowest_period, min(mean_aqi) AS lowest_aqi,
       last(period ORDER BY mean_aqi, period) AS highest_period, max(mean_aqi) AS highest_aqi
FROM means
GROUP BY county, unit
