WITH kept AS (
    SELECT *, avg(aqi) OVER (PARTITION BY county) AS mean_aqi
    FROM dated_readings
    WHERE epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
),
weeks AS (
    SELECT county, week_start, mean_aqi, count(*) AS n, sum(aqi - mean_aqi) AS residual FROM kept GROUP BY ALL
),
errors AS (
    SELECT county, CAST(sum(n) AS BIGINT) AS n_readings, count(*) AS n_weeks, mean_aqi,
           sqrt(count(*) * var_samp(residual)) / sum(n) AS standard_error
    FROM weeks
    GROUP BY ALL
)
SELECT *, mean_aqi - 1.96 * standard_error AS low_aqi, mean_aqi + 1.96 * standard_error AS high_aqi FROM errors
