SELECT file_id, position, county, aqi, epoch_ms FROM valid_elements
