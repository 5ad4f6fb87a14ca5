WITH steps AS (
    SELECT *, mean_aqi - lag(mean_aqi) OVER (PARTITION BY county ORDER BY year, week) AS delta FROM numbered_weeks
)
SELECT county, count(*) AS n_weeks,
       coalesce(first(delta ORDER BY abs(delta) DESC NULLS LAST, year, week), 0) AS max_change
FROM steps
GROUP BY county
