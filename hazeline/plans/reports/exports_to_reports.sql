WITH dated AS (
    SELECT county, aqi, epoch_ms, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, year(day) AS year,
           (dayofyear(day + CAST(6 - dayofweek(day) AS INTEGER)) + 6) // 7 AS week
    FROM valid_elements
),
periods AS (
    SELECT 'weekday_extremes_report' AS report, upper(dayname(day)) AS item, sum(aqi) / count(*) AS value
    FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'month_extremes_report', upper(monthname(day)), sum(aqi) / count(*) FROM dated GROUP BY ALL
),
county_means AS (
    SELECT county, sum(aqi) / count(*) AS mean_aqi
    FROM dated
    WHERE epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
    GROUP BY county
),
weeks AS (
    SELECT county, year, week, sum(aqi) / count(*) AS mean_aqi,
           sign(sum(aqi)) * ((abs(sum(aqi)) * 2000000 + count(*)) // (2 * count(*))) / 1e6 AS rounded_mean
    FROM dated
    GROUP BY county, year, week
),
steps AS (
    SELECT *, mean_aqi - lag(mean_aqi) OVER (PARTITION BY county ORDER BY year, week) AS delta,
           lag(year) OVER years AS prev_year, abs(rounded_mean - lag(rounded_mean) OVER years) AS size
    FROM weeks
    WINDOW years AS (PARTITION BY county, week ORDER BY year)
),
weekly AS (
    SELECT county, coalesce(delta, 0) AS max_change
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY county ORDER BY abs(delta) DESC NULLS LAST, year, week) = 1
),
yearly AS (
    SELECT round(coalesce(size, 0), 8) AS abs_change, county, week,
           CASE WHEN size > 0 THEN year || '-' || prev_year ELSE '' END AS year_pair
    FROM steps
    WHERE county IN (SELECT county FROM listed_counties)
    QUALIFY row_number() OVER (PARTITION BY county, week ORDER BY size DESC NULLS LAST, year) = 1
)
SELECT report, CAST(1 AS BIGINT) AS position, item, value
FROM periods QUALIFY row_number() OVER (PARTITION BY report ORDER BY value, item) = 1
UNION ALL
SELECT report, 2, item, value
FROM periods QUALIFY row_number() OVER (PARTITION BY report ORDER BY value DESC, item DESC) = 1
UNION ALL
SELECT 'cleanest_counties_report', row_number() OVER (ORDER BY mean_aqi, county) AS position, *
FROM county_means QUALIFY position <= 10
UNION ALL
SELECT 'most_polluted_counties_report', row_number() OVER (ORDER BY mean_aqi DESC, county DESC) AS position, *
FROM county_means QUALIFY position <= 10
UNION ALL
SELECT 'largest_weekly_change_report', row_number() OVER (ORDER BY county), * FROM weekly
UNION ALL
SELECT 'top_yearly_changes_report',
       row_number() OVER (ORDER BY abs_change DESC, county DESC, week DESC) AS position,
       printf('%s,%02d,%s', county, week, year_pair), abs_change
FROM yearly QUALIFY position <= 25
