WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY state_name, year ORDER BY mean_aqi, county) AS cleanest,
           row_number() OVER (PARTITION BY state_name, year ORDER BY mean_aqi DESC, county DESC) AS most_polluted
    FROM yearly_county_means JOIN counties USING (county)
)
SELECT state_name, year, side, CAST(place AS INTEGER) AS position, county, county_name, mean_aqi
FROM placed UNPIVOT (place FOR side IN (cleanest, most_polluted))
WHERE place <= 10
