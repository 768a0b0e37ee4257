WITH seasons AS (
    SELECT url, sum(g)::BIGINT AS season_games,
           sum(g * pts_per_g) / sum(g) FILTER (pts_per_g IS NOT NULL) AS season_points
    FROM {{season_rows}}
    WHERE g > 0
    GROUP BY url
)
SELECT url, season_games, games_played AS career_games, games_played = season_games AS games_agree,
       season_points, points_per_game AS career_points,
       round(abs(points_per_game - season_points), 6) <= 0.1 AS points_agree
FROM seasons JOIN {{coerce_types}} USING (url)
