WITH levels AS (
    SELECT watchlist_id, county, min(coalesce(alert_level, 100)) AS alert_level FROM watchlists GROUP BY ALL
)
SELECT DISTINCT watchlist_id, county, day, alert_level
FROM usable_messages JOIN levels USING (county)
WHERE NOT withdrawn AND aqi > alert_level
