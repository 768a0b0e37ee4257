WITH derived AS (
    SELECT player_id, sum(g)::DOUBLE AS games_played,
           sum(pts_per_g * g) FILTER (isfinite(pts_per_g))
               / sum(g) FILTER (isfinite(pts_per_g)) AS points_per_game,
           sum(trb_per_g * g) FILTER (isfinite(trb_per_g))
               / sum(g) FILTER (isfinite(trb_per_g)) AS rebounds_per_game,
           sum(ast_per_g * g) FILTER (isfinite(ast_per_g))
               / sum(g) FILTER (isfinite(ast_per_g)) AS assists_per_game,
           sum(ts_pct * mp) FILTER (isfinite(ts_pct) AND mp > 0)
               / sum(mp) FILTER (isfinite(ts_pct) AND mp > 0) AS true_shooting_pct,
           sum(per * mp) FILTER (isfinite(per) AND mp > 0)
               / sum(mp) FILTER (isfinite(per) AND mp > 0) AS player_efficiency_rating,
           sum(bpm * mp) FILTER (isfinite(bpm) AND mp > 0)
               / sum(mp) FILTER (isfinite(bpm) AND mp > 0) AS box_plus_minus,
           sum(ws) FILTER (isfinite(ws)) AS win_shares,
           48 * sum(ws) FILTER (isfinite(ws) AND mp > 0) / sum(mp) FILTER (isfinite(ws) AND mp > 0)
               AS win_shares_per_48,
           sum(vorp) FILTER (isfinite(vorp)) AS value_over_replacement
    FROM (SELECT DISTINCT * FROM season_lines WHERE g > 0)
    GROUP BY player_id
), stored AS (
    SELECT player_id, metric, metric_value AS kept FROM {{metric_values}}
), figures AS (
    SELECT *, coalesce(kept, found) AS figure
    FROM stored
    FULL JOIN (FROM derived UNPIVOT (found FOR metric IN (COLUMNS(* EXCLUDE (player_id)))))
        USING (player_id, metric)
    FULL JOIN (SELECT DISTINCT player_id FROM season_lines) USING (player_id)
)
SELECT player_id, player_id IN (SELECT player_id FROM bronze_players) AS has_record,
       min(figure) FILTER (metric = 'games_played')::BIGINT AS games_played,
       min(figure) FILTER (metric = 'points_per_game') AS points_per_game,
       min(figure) FILTER (metric = 'rebounds_per_game') AS rebounds_per_game,
       min(figure) FILTER (metric = 'assists_per_game') AS assists_per_game,
       min(figure) FILTER (metric = 'true_shooting_pct') AS true_shooting_pct,
       min(figure) FILTER (metric = 'player_efficiency_rating') AS player_efficiency_rating,
       min(figure) FILTER (metric = 'box_plus_minus') AS box_plus_minus,
       min(figure) FILTER (metric = 'win_shares') AS win_shares,
       min(figure) FILTER (metric = 'win_shares_per_48') AS win_shares_per_48,
       min(figure) FILTER (metric = 'value_over_replacement') AS value_over_replacement,
       coalesce(string_agg(metric, ',' ORDER BY metric) FILTER (kept IS NULL AND found IS NOT NULL), '')
           AS filled_fields
FROM figures
GROUP BY player_id
