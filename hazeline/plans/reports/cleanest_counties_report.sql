WITH means AS (
    SELECT county, sum(aqi) / count(*) AS mean_aqi
    FROM valid_lines
    WHERE epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
    GROUP BY county
)
SELECT CAST(row_number() OVER (ORDER BY mean_aqi, county) AS INTEGER) AS position, county, mean_aqi
FROM means
QUALIFY position <= 10
