WITH figures AS {{metric_values}}, asked AS (
    SELECT compare_id, left_id, right_id, unnest([
        'games_played', 'points_per_game', 'rebounds_per_game', 'assists_per_game', 'true_shooting_pct',
        'player_efficiency_rating', 'box_plus_minus', 'win_shares', 'win_shares_per_48',
        'value_over_replacement', 'championships', 'mvp_awards', 'all_star_selections',
        'all_nba_selections'
    ]) AS metric
    FROM (SELECT DISTINCT * FROM compare_requests)
)
SELECT compare_id, asked.metric, left_id, right_id,
       a.metric_value AS left_value, b.metric_value AS right_value,
       left_value - right_value AS difference,
       ['right', 'tie', 'left'][sign(difference) + 2] AS leader
FROM asked
LEFT JOIN figures AS a ON a.player_id = left_id AND a.metric = asked.metric
LEFT JOIN figures AS b ON b.player_id = right_id AND b.metric = asked.metric
