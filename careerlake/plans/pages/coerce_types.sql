WITH converted AS (
    SELECT url, field, cell_text,
           CASE WHEN stat = 'g' AND regexp_full_match(cell_text, '[+-]?[0-9]+')
                THEN try_cast(cell_text AS BIGINT) END AS whole,
           CASE WHEN stat <> 'g' AND isfinite(try_cast(cell_text AS DOUBLE))
                 AND regexp_full_match(cell_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(cell_text AS DOUBLE) END AS figure
    FROM {{career_cells}} JOIN (VALUES
        ('pts_per_g', 'g', 'games_played'), ('pts_per_g', 'pts_per_g', 'points_per_game'),
        ('pts_per_g', 'trb_per_g', 'rebounds_per_game'), ('pts_per_g', 'ast_per_g', 'assists_per_game'),
        ('per', 'per', 'player_efficiency_rating'), ('per', 'ts_pct', 'true_shooting_pct'),
        ('per', 'bpm', 'box_plus_minus'), ('per', 'ws', 'win_shares'),
        ('per', 'ws_per_48', 'win_shares_per_48'), ('per', 'vorp', 'value_over_replacement')
    ) AS fields (marker, stat, field) USING (marker, stat)
)
SELECT url,
       min(whole) AS games_played,
       min(figure) FILTER (field = 'points_per_game') AS points_per_game,
       min(figure) FILTER (field = 'rebounds_per_game') AS rebounds_per_game,
       min(figure) FILTER (field = 'assists_per_game') AS assists_per_game,
       min(figure) FILTER (field = 'true_shooting_pct') AS true_shooting_pct,
       min(figure) FILTER (field = 'player_efficiency_rating') AS player_efficiency_rating,
       min(figure) FILTER (field = 'box_plus_minus') AS box_plus_minus,
       min(figure) FILTER (field = 'win_shares') AS win_shares,
       min(figure) FILTER (field = 'win_shares_per_48') AS win_shares_per_48,
       min(figure) FILTER (field = 'value_over_replacement') AS value_over_replacement,
       nullif(min(championships), 0) AS championships,
       nullif(min(mvp_awards), 0) AS mvp_awards,
       nullif(min(all_star_selections), 0) AS all_star_selections,
       nullif(min(all_nba_selections), 0) AS all_nba_selections,
       coalesce(string_agg(field, ',' ORDER BY field)
                    FILTER (cell_text IS NOT NULL AND whole IS NULL AND figure IS NULL), '')
           AS failed_fields
FROM {{accolade_counts}} LEFT JOIN converted USING (url)
GROUP BY url
