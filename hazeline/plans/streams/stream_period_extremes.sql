WITH means AS (
    SELECT 'weekday' AS unit, upper(dayname(day)) AS period, count(*) AS n_readings, sum(aqi) / count(*) AS mean_aqi
    FROM valid_lines GROUP BY ALL
    UNION ALL
    SELECT 'month', upper(monthname(day)), count(*), sum(aqi) / count(*) FROM valid_lines GROUP BY ALL
)
SELECT unit, 'lowest' AS extreme, period, n_readings, mean_aqi
FROM means QUALIFY row_number() OVER (PARTITION BY unit ORDER BY mean_aqi, period) = 1
UNION ALL
SELECT unit, 'highest', period, n_readings, mean_aqi
FROM means QUALIFY row_number() OVER (PARTITION BY unit ORDER BY mean_aqi DESC, period DESC) = 1
