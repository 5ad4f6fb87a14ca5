WITH counts AS (
    SELECT source, word, count(*) AS n
    FROM (SELECT source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
    GROUP BY ALL
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS INTEGER) AS position,
       word, n, n / sum(n) OVER (PARTITION BY source) AS share
FROM counts
QUALIFY position <= 25
