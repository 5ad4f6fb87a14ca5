WITH found AS (
    SELECT a.file_id, a.file_name, a.size, count(v.position) AS n_valid,
           count(DISTINCT v.county) AS n_counties, min(v.epoch_ms) AS first_ms, max(v.epoch_ms) AS last_ms
    FROM (SELECT file_id, file_name, len(elements) AS size FROM export_arrays) a
    LEFT JOIN valid_elements v USING (file_id)
    GROUP BY ALL
)
SELECT file_id, file_name,
       CASE WHEN size IS NULL THEN 'unreadable'
            WHEN size = 0 THEN 'empty'
            WHEN size = n_valid THEN 'clean'
            ELSE 'flawed'
       END AS status,
       coalesce(size, 0) AS n_elements, n_valid, n_counties, first_ms, last_ms
FROM found
