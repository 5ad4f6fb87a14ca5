SELECT upper(monthname(day)) AS period, count(*) AS n_readings, sum(aqi) / count(*) AS mean_aqi
FROM dated_readings
GROUP BY ALL
