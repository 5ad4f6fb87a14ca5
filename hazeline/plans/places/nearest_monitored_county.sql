WITH RECURSIVE monitored AS (
    SELECT county AS source_county, sum(aqi) / count(*) AS mean_aqi
    FROM dated_readings SEMI JOIN counties USING (county)
    WHERE epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
    GROUP BY county
),
reached (county, source_county, hops) USING KEY (county) AS (
    SELECT source_county, source_county, 0 FROM monitored
    UNION ALL
    SELECT neighbor, min(source_county), min(hops) + 1
    FROM reached JOIN borders USING (county)
    WHERE neighbor NOT IN (SELECT county FROM recurring.reached)
    GROUP BY neighbor
)
SELECT county, source_county, hops, mean_aqi
FROM counties LEFT JOIN reached USING (county) LEFT JOIN monitored USING (source_county)
