SELECT line_id, county, aqi, epoch_ms, year FROM valid_lines
