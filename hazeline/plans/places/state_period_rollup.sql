WITH placed AS (
    SELECT coalesce(state_name, 'UNKNOWN') AS state_name, year, CAST(month(day) AS INTEGER) AS month, county, aqi
    FROM dated_readings LEFT JOIN counties USING (county)
)
SELECT CASE grouping(state_name, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'state' ELSE 'total'
       END AS level,
       state_name, year, month, count(*) AS n_readings, count(DISTINCT county) AS n_counties,
       sum(aqi) / count(*) AS mean_aqi, max(aqi) AS max_aqi
FROM placed
GROUP BY ROLLUP (state_name, year, month)
HAVING count(*) > 0
