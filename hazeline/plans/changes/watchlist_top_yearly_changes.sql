SELECT watchlist_id, CAST(row_number() OVER lists - 1 AS INTEGER) AS rank, abs_change, county, week, year_pair
FROM (SELECT DISTINCT watchlist_id, county FROM watchlists) JOIN largest_yearly_changes USING (county)
WINDOW lists AS (PARTITION BY watchlist_id ORDER BY abs_change DESC, county DESC, week DESC)
QUALIFY rank < 25
