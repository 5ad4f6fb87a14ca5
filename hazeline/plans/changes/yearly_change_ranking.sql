WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY abs_change DESC, county DESC, week DESC) - 1 AS rank
    FROM largest_yearly_changes
)
SELECT *, rank || chr(9) || printf('%014.8f,%s,%02d,%s', abs_change, county, week, year_pair) AS line
FROM ranked
