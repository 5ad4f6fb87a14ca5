SELECT county, aqi, epoch_ms FROM valid_elements
