WITH ranked AS (
    SELECT county, year, mean_aqi, row_number() OVER (PARTITION BY year ORDER BY mean_aqi, county) AS position
    FROM yearly_county_means
)
SELECT now.*, earlier.position AS prev_position, earlier.position - now.position AS places_gained
FROM ranked now LEFT JOIN ranked earlier ON earlier.county = now.county AND earlier.year = now.year - 1
