WITH weeks AS (
    SELECT county, 'calendar' AS week_rule, year, week, sum(aqi) / count(*) AS mean_aqi FROM dated_readings GROUP BY ALL
    UNION ALL
    SELECT county, 'sunday', year(week_start + 6), week, sum(aqi) / count(*) FROM dated_readings GROUP BY ALL
    UNION ALL
    SELECT county, 'iso', isoyear(day), weekofyear(day), sum(aqi) / count(*) FROM dated_readings GROUP BY ALL
),
steps AS (
    SELECT *, mean_aqi - lag(mean_aqi) OVER (PARTITION BY county, week_rule ORDER BY year, week) AS delta FROM weeks
),
largest AS (
    SELECT *
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY county, week_rule ORDER BY abs(delta) DESC NULLS LAST, year, week) = 1
)
SELECT county, week_rule, coalesce(delta, 0) AS max_change,
       CASE WHEN delta <> 0 THEN CAST(year AS INTEGER) END AS year,
       CASE WHEN delta <> 0 THEN CAST(week AS INTEGER) END AS week
FROM largest
