WITH everything AS (
    SELECT county, epoch_ms, aqi, 'export' AS origin, 1 AS trust FROM valid_elements
    UNION ALL
    SELECT county, epoch_ms, aqi, 'line', 2 FROM valid_lines
    UNION ALL
    SELECT county, epoch_ms, aqi, 'archive', 3 FROM dated_readings
)
SELECT county, epoch_ms, aqi, origin, count(*) OVER (PARTITION BY county, epoch_ms) AS n_rows
FROM everything
QUALIFY row_number() OVER (PARTITION BY county, epoch_ms ORDER BY trust, aqi DESC) = 1
