-- The steps that several SQL definitions build on. Each definition is run after this clause.
WITH
-- The counties followed by the year-over-year report.
listed_counties AS (
    SELECT unnest(['G0600570', 'G0600610', 'G0600170', 'G0601150', 'G0600070',
                   'G0600910', 'G0601010', 'G0800690', 'G0801230', 'G0800130']) AS county
),
export_arrays AS (
    SELECT file_id, file_name, delivered_ms,
           -- DuckDB lets trailing commas, NaN and Infinity pass, which JSON does not.
           regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf') AS lenient,
           CASE WHEN json_valid(body) AND NOT lenient THEN
               CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
           END AS elements
    FROM export_files
),
export_fields AS (
    SELECT file_id, file_name, CAST(position AS INTEGER) AS position,
           CASE WHEN json_type(element, '$.GISJOIN') = 'VARCHAR' THEN element ->> '$.GISJOIN' END AS county,
           element ->> '$.aqi' AS aqi_text,
           element ->> '$.epoch_time."$numberLong"' AS time_text
    FROM (
        SELECT file_id, file_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
        FROM export_arrays
    )
),
valid_elements AS (
    SELECT file_id, file_name, position, county,
           TRY_CAST(aqi_text AS INTEGER) AS aqi, TRY_CAST(time_text AS BIGINT) AS epoch_ms
    FROM export_fields
    WHERE NOT regexp_matches(county, '[,\r\n]')
      AND regexp_full_match(aqi_text, '[+-]?[0-9]+') AND aqi IS NOT NULL
      AND regexp_full_match(time_text, '[+-]?[0-9]+') AND epoch_ms IS NOT NULL
),
checked_lines AS (
    SELECT line_id, file_name, line, split_part(line, ',', 1) AS county,
           split_part(line, ',', 2) AS aqi_text, split_part(line, ',', 3) AS time_text,
           TRY_CAST(aqi_text AS INTEGER) AS aqi, TRY_CAST(time_text AS BIGINT) AS epoch_ms,
           CASE WHEN aqi_text = '' OR time_text = '' THEN 'missing_field'
                WHEN NOT regexp_full_match(aqi_text, '[+-]?[0-9]+')
                  OR NOT regexp_full_match(time_text, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN aqi IS NULL OR epoch_ms IS NULL THEN 'out_of_range'
           END AS reason
    FROM reading_lines
),
valid_lines AS (
    SELECT line_id, county, aqi, epoch_ms, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day,
           CAST(year(day) AS INTEGER) AS year,
           CAST((dayofyear(day + CAST(6 - dayofweek(day) AS INTEGER)) + 6) // 7 AS INTEGER) AS week
    FROM checked_lines
    WHERE reason IS NULL
),
dated_readings AS (
    SELECT county, aqi, epoch_ms, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day,
           day - CAST(dayofweek(day) AS INTEGER) AS week_start,
           CAST(year(day) AS INTEGER) AS year,
           CAST((dayofyear(week_start + 6) + 6) // 7 AS INTEGER) AS week
    FROM readings
    WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL
),
daily_peaks AS (
    SELECT county, year, day, max(aqi) AS aqi FROM dated_readings GROUP BY ALL
),
yearly_county_means AS (
    SELECT county, year, count(*) AS n_readings, sum(aqi) / count(*) AS mean_aqi FROM dated_readings GROUP BY ALL
),
unbroken_weeks AS (
    SELECT county, week_start, sum(aqi) / count(*) AS mean_aqi FROM dated_readings GROUP BY ALL
),
numbered_weeks AS (
    SELECT county, year, week, count(*) AS n_readings, sum(aqi) / count(*) AS mean_aqi,
           -- Half-up to 6 decimals, in integers.
           sign(sum(aqi)) * ((abs(sum(aqi)) * 2000000 + count(*)) // (2 * count(*))) / 1e6 AS rounded_mean
    FROM dated_readings
    GROUP BY county, year, week
),
yearly_steps AS (
    SELECT county, week, year, rounded_mean, lag(year) OVER years AS prev_year,
           rounded_mean - lag(rounded_mean) OVER years AS delta
    FROM numbered_weeks
    WINDOW years AS (PARTITION BY county, week ORDER BY year)
),
largest_yearly_changes AS (
    SELECT county, week, round(coalesce(abs(delta), 0), 8) AS abs_change,
           CASE WHEN delta <> 0 THEN year || '-' || prev_year ELSE '' END AS year_pair
    FROM yearly_steps
    QUALIFY row_number() OVER (PARTITION BY county, week ORDER BY abs(delta) DESC NULLS LAST, year) = 1
),
listed_borders AS (
    SELECT county, neighbor
    FROM (SELECT county, unnest(neighbors) AS neighbor FROM counties)
    WHERE neighbor <> county AND neighbor IN (SELECT county FROM counties)
),
borders AS (
    SELECT county, neighbor FROM listed_borders UNION SELECT neighbor, county FROM listed_borders
),
usable_messages AS (
    SELECT DISTINCT *, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day,
           CAST(year(day) AS INTEGER) AS year,
           CAST((dayofyear(day + CAST(6 - dayofweek(day) AS INTEGER)) + 6) // 7 AS INTEGER) AS week
    FROM reading_feed
    WHERE county IS NOT NULL AND epoch_ms IS NOT NULL AND (withdrawn OR aqi IS NOT NULL)
),
winning_messages AS (
    SELECT *
    FROM usable_messages
    QUALIFY row_number() OVER (PARTITION BY county, epoch_ms ORDER BY received_ms DESC, message_id DESC) = 1
),
merged_readings AS (
    SELECT county, epoch_ms, aqi, CAST(NULL AS BIGINT) AS message_id, year, week
    FROM dated_readings ANTI JOIN winning_messages USING (county, epoch_ms)
    UNION ALL
    SELECT county, epoch_ms, aqi, message_id, year, week FROM winning_messages WHERE NOT withdrawn
),
line_words AS (
    SELECT line_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS word
    FROM (SELECT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS words FROM text_lines)
)
