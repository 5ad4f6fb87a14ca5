WITH high AS (
    SELECT message_id, county, epoch_ms, aqi FROM usable_messages WHERE NOT withdrawn AND aqi > 100
)
SELECT high.*, count(DISTINCT other.county) AS n_confirming
FROM high
LEFT JOIN borders ON borders.county = high.county
LEFT JOIN high other ON other.county = borders.neighbor AND abs(other.epoch_ms - high.epoch_ms) <= 86400000
GROUP BY ALL
