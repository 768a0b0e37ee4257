SELECT url,
       min(cell_text) FILTER (stat = 'per') AS player_efficiency_rating,
       min(cell_text) FILTER (stat = 'ts_pct') AS true_shooting_pct,
       min(cell_text) FILTER (stat = 'bpm') AS box_plus_minus,
       min(cell_text) FILTER (stat = 'ws') AS win_shares,
       min(cell_text) FILTER (stat = 'ws_per_48') AS win_shares_per_48,
       min(cell_text) FILTER (stat = 'vorp') AS value_over_replacement
FROM player_pages LEFT JOIN (FROM {{career_cells}} WHERE marker = 'per') USING (url)
GROUP BY url
