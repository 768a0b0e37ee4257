SELECT player_id, name, position, silver.era, games_played, points_per_game, win_shares, championships,
       score,
       if(score IS NULL, NULL,
          rank() OVER (PARTITION BY silver.era ORDER BY round(score, 6) DESC NULLS LAST)) AS era_place
FROM {{silver_players}} AS silver JOIN {{weighted_score}} USING (player_id)
