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
),
regional AS (
    SELECT county, week_start, episode
    FROM unhealthy JOIN members USING (node)
    QUALIFY count(DISTINCT county) OVER (PARTITION BY episode) > 1
),
replaced AS (
    SELECT county, year, aqi, episode,
           CASE WHEN episode IS NULL THEN aqi ELSE coalesce(
               avg(aqi) FILTER (episode IS NULL) OVER (PARTITION BY county, month(day)),
               avg(aqi) FILTER (episode IS NULL) OVER (PARTITION BY county),
               aqi
           ) END AS background
    FROM dated_readings LEFT JOIN regional USING (county, week_start)
)
SELECT county, year, count(*) AS n_readings, count(episode) AS n_affected, count(DISTINCT episode) AS n_episodes,
       sum(aqi) / count(*) AS mean_aqi, avg(background) AS background_aqi
FROM replaced
GROUP BY county, year
