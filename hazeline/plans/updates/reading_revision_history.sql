WITH events AS (
    SELECT county, epoch_ms, received_ms, message_id, CASE WHEN NOT withdrawn THEN aqi END AS value
    FROM usable_messages
    QUALIFY row_number() OVER (PARTITION BY county, epoch_ms, received_ms ORDER BY message_id DESC) = 1
),
changes AS (
    SELECT *
    FROM events
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY county, epoch_ms ORDER BY received_ms)
)
SELECT county, epoch_ms, received_ms AS valid_from_ms,
       lead(received_ms) OVER (PARTITION BY county, epoch_ms ORDER BY received_ms) AS valid_to_ms,
       value AS aqi, message_id
FROM changes
QUALIFY value IS NOT NULL
