SELECT county, year, week, n_readings, mean_aqi FROM numbered_weeks
