WITH means AS (
    SELECT player_id, season, stat, sum(g)::BIGINT AS games, sum(g * figure) / sum(g) AS stat_value
    FROM (SELECT DISTINCT * FROM season_lines) UNPIVOT (figure FOR stat IN (pts_per_g, trb_per_g, ast_per_g))
    WHERE g > 0 AND isfinite(figure)
    GROUP BY player_id, season, stat
)
SELECT *, if(stddev_pop(stat_value) OVER peers < 1e-9, 0,
             (stat_value - avg(stat_value) OVER peers) / stddev_pop(stat_value) OVER peers) AS z
FROM means
WINDOW peers AS (PARTITION BY season, stat)
