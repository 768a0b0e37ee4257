WITH profiles AS MATERIALIZED (
    SELECT player_id, era, list(z ORDER BY metric) AS profile
    FROM {{era_zscores}}
    WHERE metric IN ('points_per_game', 'rebounds_per_game', 'assists_per_game', 'true_shooting_pct',
                     'player_efficiency_rating', 'win_shares_per_48')
    GROUP BY player_id, era
    HAVING count(z) = 6
)
SELECT probe.player_id, other.era AS other_era, other.player_id AS match_id,
       list_distance(probe.profile, other.profile) AS distance
FROM watchlist JOIN profiles AS probe USING (player_id) JOIN profiles AS other ON other.era <> probe.era
QUALIFY row_number() OVER (PARTITION BY probe.player_id, other.era ORDER BY round(distance, 6), match_id) = 1
