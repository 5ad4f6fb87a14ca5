SELECT unnest(['county_first', 'year_first']) AS layout, county, year, week, mean_aqi
FROM numbered_weeks
WHERE NOT regexp_matches(county, '[,\r\n]')
