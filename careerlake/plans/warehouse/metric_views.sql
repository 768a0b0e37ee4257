SELECT ['era_position', 'era', 'position', 'all'][grouping(era, position) + 1] AS grain, era, position,
       count(*) AS players,
       count(*) FILTER (is_active) AS active_players,
       coalesce(sum(games_played) FILTER (games_played > 0), 0)::BIGINT AS games,
       sum(games_played * points_per_game) FILTER (games_played > 0)
           / sum(games_played) FILTER (games_played > 0 AND points_per_game IS NOT NULL) AS points_per_game,
       avg(player_efficiency_rating) AS mean_efficiency,
       sum(championships)::BIGINT AS championships,
       sum(mvp_awards)::BIGINT AS mvp_awards
FROM {{silver_players}}
GROUP BY CUBE (era, position)
HAVING count(*) > 0
