WITH RECURSIVE unhealthy AS (
    SELECT *, row_number() OVER (ORDER BY week_start, county) AS node FROM unbroken_weeks WHERE mean_aqi > 100
),
links AS (
    SELECT a.node AS src, b.node AS dst
    FROM unhealthy a
    JOIN borders USING (county)
    JOIN unhealthy b ON b.county = borders.neighbor AND b.week_start = a.week_start
    UNION ALL
    SELECT a.node, b.node
    FROM unhealthy a JOIN unhealthy b ON b.county = a.county AND abs(b.week_start - a.week_start) = 7
),
reachable AS (
    SELECT node, node AS origin FROM unhealthy WHERE node NOT IN (SELECT src FROM links WHERE dst < src)
    UNION
    SELECT dst, origin FROM reachable JOIN links ON src = node WHERE dst > origin
),
members AS (
    SELECT node, min(origin) AS episode FROM reachable GROUP BY node
)
SELECT min(week_start) AS first_week, arg_min(county, node) AS first_county, max(week_start) AS last_week,
       count(DISTINCT county) AS n_counties, count(*) AS n_county_weeks, max(mean_aqi) AS peak_aqi
FROM unhealthy JOIN members USING (node)
GROUP BY episode
