SELECT county, epoch_ms, aqi, message_id FROM merged_readings
