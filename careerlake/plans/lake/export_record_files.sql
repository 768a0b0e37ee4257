WITH exported AS (
    SELECT 'bronze/players/' || player_id || '.json' AS object_key,
           if(object_key IN (SELECT object_key FROM lake_objects), 'replaced', 'inserted') AS action,
           'ok' AS status, player_id, stored.name, url, stored.games_played,
           clean.points_per_game, clean.rebounds_per_game, clean.assists_per_game,
           clean.true_shooting_pct, clean.player_efficiency_rating, clean.box_plus_minus,
           clean.win_shares, clean.win_shares_per_48, clean.value_over_replacement,
           stored.championships, stored.mvp_awards, stored.all_star_selections,
           stored.all_nba_selections, stored.position, years_active
    FROM bronze_players AS stored JOIN {{silver_players}} AS clean USING (player_id)
    WHERE NOT contains(player_id, '/')
)
FROM exported
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM {{bronze_scan}} ANTI JOIN exported USING (object_key)
