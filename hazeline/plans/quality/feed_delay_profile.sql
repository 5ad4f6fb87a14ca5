WITH messages AS (
    SELECT *, count(*) AS n_copies FROM reading_feed GROUP BY ALL
),
delays AS (
    SELECT *, county IS NOT NULL AND epoch_ms IS NOT NULL AND (withdrawn OR aqi IS NOT NULL) AS usable,
           CASE WHEN usable THEN (received_ms - epoch_ms) / 3600000 END AS hours
    FROM messages
)
SELECT CAST(make_timestamp(received_ms * 1000) AS DATE) AS day, count(*) AS n_messages,
       CAST(sum(n_copies - 1) AS BIGINT) AS n_redeliveries,
       count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND withdrawn) AS n_withdrawals,
       count(*) FILTER (hours < 0) AS n_early,
       count(*) FILTER (hours > 72) AS n_late,
       avg(hours) FILTER (hours BETWEEN 0 AND 72) AS usual_delay_hours,
       max(hours) AS max_delay_hours
FROM delays
GROUP BY ALL
