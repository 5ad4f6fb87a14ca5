WITH exported AS (
    SELECT county, epoch_ms, list_sort(list(DISTINCT aqi)) AS ours FROM valid_elements GROUP BY ALL
),
archived AS (
    SELECT county, epoch_ms, list_sort(list(DISTINCT aqi)) AS theirs FROM dated_readings GROUP BY ALL
)
SELECT county,
       count(*) FILTER (ours = theirs) AS n_equal,
       count(*) FILTER (ours <> theirs) AS n_different,
       count(*) FILTER (theirs IS NULL) AS n_export_only,
       count(*) FILTER (ours IS NULL) AS n_archive_only
FROM exported FULL JOIN archived USING (county, epoch_ms)
GROUP BY ALL
