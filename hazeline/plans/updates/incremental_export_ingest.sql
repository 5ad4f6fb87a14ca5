WITH in_force AS (
    SELECT file_id
    FROM export_arrays
    WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_ms DESC, file_id DESC) = 1
)
SELECT file_name, position, file_id, county, aqi, epoch_ms FROM valid_elements JOIN in_force USING (file_id)
