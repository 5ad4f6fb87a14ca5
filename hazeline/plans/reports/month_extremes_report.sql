WITH means AS (
    SELECT upper(monthname(day)) AS period, sum(aqi) / count(*) AS mean_aqi FROM valid_lines GROUP BY ALL
)
(SELECT 'lowest' AS extreme, *, 'Lowest: ' || period AS label FROM means ORDER BY mean_aqi, period LIMIT 1)
UNION ALL
(SELECT 'highest', *, 'Highest: ' || period FROM means ORDER BY mean_aqi DESC, period DESC LIMIT 1)
