SELECT county, count(*) AS n_readings, sum(aqi) / count(*) AS mean_aqi
FROM dated_readings
WHERE epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
GROUP BY county
