SELECT county, epoch_ms, aqi, message_id
FROM winning_messages
WHERE NOT withdrawn
QUALIFY row_number() OVER (PARTITION BY county ORDER BY epoch_ms DESC) = 1
