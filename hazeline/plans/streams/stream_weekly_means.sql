SELECT county, year, week, count(*) AS n_readings, sum(aqi) / count(*) AS mean_aqi
FROM winning_messages
WHERE NOT withdrawn
GROUP BY ALL
