WITH unhealthy AS (
    SELECT county, aqi, epoch_ms, epoch_ms - lag(epoch_ms) OVER (PARTITION BY county ORDER BY epoch_ms) AS pause
    FROM dated_readings
    WHERE aqi > 100
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 259200000) OVER (PARTITION BY county ORDER BY epoch_ms) AS spell FROM unhealthy
)
SELECT county, min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms, count(*) AS n_readings, max(aqi) AS peak_aqi
FROM numbered
GROUP BY county, spell
