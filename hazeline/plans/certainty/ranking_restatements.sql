WITH means AS (
    SELECT is_new, county, sum(aqi) / count(*) AS mean_aqi
    FROM (
        SELECT false AS is_new, county, aqi, epoch_ms FROM dated_readings
        UNION ALL
        SELECT true, county, aqi, epoch_ms FROM merged_readings
    )
    WHERE epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY is_new ORDER BY mean_aqi, county) AS cleanest,
           row_number() OVER (PARTITION BY is_new ORDER BY mean_aqi DESC, county DESC) AS most_polluted
    FROM means
)
SELECT side, CAST(place AS INTEGER) AS position,
       max(county) FILTER (NOT is_new) AS old_county, max(mean_aqi) FILTER (NOT is_new) AS old_mean,
       max(county) FILTER (is_new) AS new_county, max(mean_aqi) FILTER (is_new) AS new_mean,
       (old_county, old_mean) IS DISTINCT FROM (new_county, new_mean) AS restated
FROM placed UNPIVOT (place FOR side IN (cleanest, most_polluted))
WHERE place <= 10
GROUP BY side, place
