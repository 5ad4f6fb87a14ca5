WITH sorted AS (
    SELECT coalesce(state_name, 'UNKNOWN') AS state_name, year, count(*) AS n_readings, list_sort(list(aqi)) AS aqis
    FROM dated_readings LEFT JOIN counties USING (county)
    GROUP BY ALL
)
SELECT state_name, year, n_readings,
       aqis[(n_readings * 50 + 99) // 100] AS p50,
       aqis[(n_readings * 90 + 99) // 100] AS p90,
       aqis[(n_readings * 99 + 99) // 100] AS p99
FROM sorted
