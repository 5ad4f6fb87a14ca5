SELECT county, day, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
       avg(aqi) FILTER (on_time) AS mean_aqi, max(aqi) FILTER (on_time) AS max_aqi
FROM (SELECT *, received_ms - epoch_ms <= 259200000 AS on_time FROM usable_messages WHERE NOT withdrawn)
GROUP BY county, day
