WITH baselines AS (
    SELECT own.county, own.year, own.month, avg(aqi) AS baseline_aqi, stddev_samp(aqi) AS baseline_sd
    FROM (SELECT DISTINCT county, year, month(day) AS month FROM daily_peaks) own
    JOIN daily_peaks other ON other.county = own.county AND month(other.day) = own.month AND other.year <> own.year
    GROUP BY ALL
    HAVING count(*) >= 20 AND min(aqi) < max(aqi)
)
SELECT d.county, day, aqi, baseline_aqi, baseline_sd, (aqi - baseline_aqi) / baseline_sd AS score
FROM daily_peaks d JOIN baselines b ON b.county = d.county AND b.year = d.year AND b.month = month(d.day)
WHERE abs(score) > 3
