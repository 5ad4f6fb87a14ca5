WITH earlier AS (
    SELECT county, year, week, count(*) AS n, sum(aqi) AS total FROM dated_readings GROUP BY ALL
),
later AS (
    SELECT county, year, week, count(*) AS n, sum(aqi) AS total FROM merged_readings GROUP BY ALL
)
SELECT county, year, week, coalesce(earlier.n, 0) AS old_n, coalesce(later.n, 0) AS new_n,
       earlier.total / earlier.n AS old_mean, later.total / later.n AS new_mean
FROM earlier FULL JOIN later USING (county, year, week)
WHERE earlier.n IS DISTINCT FROM later.n OR earlier.total IS DISTINCT FROM later.total
