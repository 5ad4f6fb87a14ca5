WITH lines AS (
    SELECT line_id, file_name, county AS code, aqi, epoch_ms FROM checked_lines WHERE reason IS NULL
),
plain AS (
    SELECT code, translate(trim(code, ' "'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form,
           code IN (SELECT county FROM counties) AS known
    FROM (SELECT code FROM lines UNION SELECT county FROM counties)
),
spellings AS (
    SELECT a.code, min(b.code) AS by_spelling
    FROM plain a JOIN plain b ON a.form = b.form AND b.known
    GROUP BY a.code
    HAVING count(*) = 1
),
uses AS (
    SELECT DISTINCT code, file_name, known FROM lines JOIN plain USING (code)
),
candidates AS (
    SELECT DISTINCT a.code, b.code AS county
    FROM uses a JOIN uses b USING (file_name)
    WHERE NOT a.known AND a.code <> '' AND b.known
),
scores AS (
    SELECT code, county, count(DISTINCT (epoch_ms, aqi)) AS score
    FROM candidates JOIN lines USING (code) JOIN readings USING (county, epoch_ms, aqi)
    GROUP BY code, county
),
series AS (
    SELECT code, county AS by_series
    FROM scores a
    WHERE score >= 5
      AND NOT EXISTS (FROM scores b WHERE b.code = a.code AND b.county <> a.county AND a.score <= 2 * b.score)
)
SELECT line_id, code, CASE WHEN known THEN code ELSE coalesce(by_spelling, by_series, code) END AS county,
       CASE WHEN known THEN 'known' WHEN by_spelling IS NOT NULL THEN 'spelling'
            WHEN by_series IS NOT NULL THEN 'series' ELSE 'unresolved' END AS basis,
       aqi, epoch_ms
FROM lines JOIN plain USING (code) LEFT JOIN spellings USING (code) LEFT JOIN series USING (code)
