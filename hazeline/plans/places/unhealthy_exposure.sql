SELECT state_name, year, CAST(sum(population) AS BIGINT) AS monitored_person_days,
       CAST(sum(CASE WHEN aqi > 100 THEN population ELSE 0 END) AS BIGINT) AS unhealthy_person_days,
       unhealthy_person_days / monitored_person_days AS unhealthy_share
FROM daily_peaks JOIN counties USING (county)
WHERE population > 0
GROUP BY state_name, year
