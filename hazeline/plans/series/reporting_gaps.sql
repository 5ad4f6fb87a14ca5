WITH days AS (
    SELECT county, day, lead(day) OVER (PARTITION BY county ORDER BY day) AS resumed, max(day) OVER () AS horizon
    FROM daily_peaks
)
SELECT county, day + 1 AS first_day, coalesce(resumed - 1, horizon) AS last_day,
       last_day - day AS n_days, resumed IS NULL AS ongoing
FROM days
WHERE n_days >= 14
