SELECT county, week, year, rounded_mean AS mean_aqi, prev_year, round(delta, 8) AS delta FROM yearly_steps
