WITH gaps AS (
    SELECT *, (lead(week_start) OVER series - week_start) // 7 AS span, lead(mean_aqi) OVER series AS next_mean
    FROM unbroken_weeks
    WINDOW series AS (PARTITION BY county ORDER BY week_start)
)
SELECT county, week_start, mean_aqi, false AS filled FROM unbroken_weeks
UNION ALL
SELECT county, week_start + CAST(7 * step AS INTEGER), (mean_aqi * (span - step) + next_mean * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span BETWEEN 2 AND 5)
