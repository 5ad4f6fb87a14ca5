WITH weeks AS (
    SELECT county, avg(aqi) FILTER (isodow(day) > 5) - avg(aqi) FILTER (isodow(day) <= 5) AS difference
    FROM dated_readings
    GROUP BY county, date_trunc('week', day)
)
SELECT county, count(*) AS n_weeks, avg(difference) AS weekend_excess,
       stddev_samp(difference) / sqrt(count(*)) AS standard_error
FROM weeks
WHERE difference IS NOT NULL
GROUP BY county
HAVING count(*) >= 26
