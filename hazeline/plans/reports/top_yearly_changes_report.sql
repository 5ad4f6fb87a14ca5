WITH weeks AS (
    SELECT county, year, week,
           sign(sum(aqi)) * ((abs(sum(aqi)) * 2000000 + count(*)) // (2 * count(*))) / 1e6 AS rounded_mean
    FROM valid_lines
    WHERE county IN (SELECT county FROM listed_counties)
    GROUP BY county, year, week
),
steps AS (
    SELECT *, lag(year) OVER years AS prev_year, abs(rounded_mean - lag(rounded_mean) OVER years) AS size
    FROM weeks
    WINDOW years AS (PARTITION BY county, week ORDER BY year)
),
largest AS (
    SELECT round(coalesce(size, 0), 8) AS abs_change, county, week,
           CASE WHEN size > 0 THEN year || '-' || prev_year ELSE '' END AS year_pair
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY county, week ORDER BY size DESC NULLS LAST, year) = 1
)
SELECT CAST(row_number() OVER (ORDER BY abs_change DESC, county DESC, week DESC) - 1 AS INTEGER) AS rank, *
FROM largest
QUALIFY rank < 25
