WITH marked AS (
    SELECT *, min(aqi) OVER same_time < max(aqi) OVER same_time AS has_rivals
    FROM readings
    WINDOW same_time AS (PARTITION BY county, epoch_ms)
)
SELECT county, count(*) AS n_rows,
       count(*) - count(aqi) AS n_null_aqi,
       count(*) - count(epoch_ms) AS n_null_time,
       count(*) FILTER (aqi < 0 OR aqi > 500) AS n_off_scale,
       count(*) - count(DISTINCT (aqi, epoch_ms)) AS n_repeats,
       count(DISTINCT epoch_ms) FILTER (has_rivals) AS n_conflicts,
       coalesce(county IN (SELECT county FROM counties), false) AS known
FROM marked
GROUP BY county
