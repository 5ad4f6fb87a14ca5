WITH inhabited AS (
    SELECT county, state_name, population, sum(population) OVER (PARTITION BY state_name) AS state_population
    FROM counties
    WHERE population > 0
)
SELECT state_name, year, count(*) AS n_counties, CAST(sum(population) AS BIGINT) AS covered_population,
       sum(population) / max(state_population) AS covered_share,
       sum(population * mean_aqi) / sum(population) AS weighted_aqi
FROM yearly_county_means JOIN inhabited USING (county)
GROUP BY state_name, year
