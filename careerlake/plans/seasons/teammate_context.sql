WITH known AS (
    SELECT DISTINCT *,
           CASE WHEN g >= 0 AND pts_per_g >= 0 AND isfinite(pts_per_g) THEN g * pts_per_g END AS points,
           CASE WHEN mp > 0 AND isfinite(per) THEN mp END AS weight
    FROM season_lines
)
SELECT own.player_id, season, team_id, count(*) - 1 AS teammates,
       sum(mate.weight * mate.per) FILTER (mate.player_id <> own.player_id)
           / sum(mate.weight) FILTER (mate.player_id <> own.player_id) AS teammate_per,
       own.points / nullif(sum(mate.points), 0) AS points_share
FROM known AS own JOIN known AS mate USING (season, team_id)
GROUP BY own.player_id, season, team_id, own.points
