WITH sides AS (
    SELECT compare_id, requested_at, unnest(['left', 'right']) AS side,
           unnest([left_id, right_id]) AS player_id
    FROM compare_requests
), states AS (
    SELECT compare_id, side, change_id,
           CASE WHEN change_id IS NULL THEN kept.points_per_game
                WHEN NOT deleted THEN changed.points_per_game END AS points
    FROM sides
    LEFT JOIN bronze_players AS kept ON kept.player_id = sides.player_id
    LEFT JOIN record_changes AS changed
           ON changed.player_id = sides.player_id AND changed_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY compare_id, side ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT compare_id,
       min(change_id) FILTER (side = 'left') AS left_change_id,
       min(change_id) FILTER (side = 'right') AS right_change_id,
       min(points) FILTER (side = 'left' AND isfinite(points)) AS left_points,
       min(points) FILTER (side = 'right' AND isfinite(points)) AS right_points,
       ['right', 'tie', 'left'][sign(left_points - right_points) + 2] AS leader
FROM states
GROUP BY compare_id
