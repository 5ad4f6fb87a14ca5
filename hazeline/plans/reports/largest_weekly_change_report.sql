WITH weeks AS (
    SELECT county, year, week, sum(aqi) / count(*) AS mean_aqi FROM valid_lines GROUP BY ALL
),
steps AS (
    SELECT *, mean_aqi - lag(mean_aqi) OVER (PARTITION BY county ORDER BY year, week) AS delta FROM weeks
)
SELECT county, coalesce(delta, 0) AS max_change
FROM steps
QUALIFY row_number() OVER (PARTITION BY county ORDER BY abs(delta) DESC NULLS LAST, year, week) = 1
