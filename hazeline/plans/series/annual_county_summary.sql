SELECT county, year, count(*) AS n_days,
       count(*) FILTER (aqi <= 50) AS good_days,
       count(*) FILTER (aqi BETWEEN 51 AND 100) AS moderate_days,
       count(*) FILTER (aqi BETWEEN 101 AND 150) AS sensitive_days,
       count(*) FILTER (aqi BETWEEN 151 AND 200) AS unhealthy_days,
       count(*) FILTER (aqi BETWEEN 201 AND 300) AS very_unhealthy_days,
       count(*) FILTER (aqi > 300) AS hazardous_days,
       list_sort(list(aqi))[(count(*) + 1) // 2] AS median_aqi,
       list_sort(list(aqi))[(count(*) * 9 + 9) // 10] AS p90_aqi,
       max(aqi) AS max_aqi, first(day ORDER BY aqi DESC, day) AS worst_day
FROM daily_peaks
GROUP BY county, year
