SELECT url,
       min(cell_text) FILTER (stat = 'g') AS games_played,
       min(cell_text) FILTER (stat = 'pts_per_g') AS points_per_game,
       min(cell_text) FILTER (stat = 'trb_per_g') AS rebounds_per_game,
       min(cell_text) FILTER (stat = 'ast_per_g') AS assists_per_game
FROM player_pages LEFT JOIN (FROM {{career_cells}} WHERE marker = 'pts_per_g') USING (url)
GROUP BY url
