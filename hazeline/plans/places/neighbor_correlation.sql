-- Materialized, or DuckDB pairs all counties of a week before it looks at the borders.
WITH one_side AS MATERIALIZED (
    SELECT * FROM borders JOIN unbroken_weeks USING (county) WHERE county < neighbor
)
SELECT a.county AS county_a, b.county AS county_b, count(*) AS n_weeks,
       CASE WHEN count(DISTINCT a.mean_aqi) > 1 AND count(DISTINCT b.mean_aqi) > 1
            THEN corr(a.mean_aqi, b.mean_aqi)
       END AS correlation
FROM one_side a JOIN unbroken_weeks b ON b.county = a.neighbor AND b.week_start = a.week_start
GROUP BY a.county, b.county
HAVING count(*) >= 26
