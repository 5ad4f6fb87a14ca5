SELECT county || ',' || aqi || ',' || epoch_ms AS line
FROM dated_readings
WHERE NOT regexp_matches(county, '[,\r\n]')
