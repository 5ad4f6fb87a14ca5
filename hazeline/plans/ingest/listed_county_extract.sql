SELECT county, aqi, epoch_ms
FROM dated_readings
WHERE county IN (SELECT county FROM listed_counties) AND epoch_ms >= 1577836800000 AND epoch_ms < 1609459199000
