WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY mean_aqi, county) AS cleanest,
           row_number() OVER (PARTITION BY year ORDER BY mean_aqi DESC, county DESC) AS most_polluted
    FROM yearly_county_means
)
SELECT year, side, CAST(place AS INTEGER) AS position, county, n_readings, mean_aqi
FROM placed UNPIVOT (place FOR side IN (cleanest, most_polluted))
WHERE place <= 10
