WITH fresh AS {{player_records}}, broken AS (
    WITH bronze_players AS (FROM fresh)
    SELECT player_id, string_agg(rule_name, ',' ORDER BY rule_name) AS rules
    FROM {{validate_rules}}
    GROUP BY player_id
)
SELECT player_id,
       CASE WHEN rules IS NOT NULL THEN 'quarantined' WHEN kept.url IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome,
       coalesce(rules, '') AS failed_rules,
       if(rules IS NULL, fresh.games_played, kept.games_played) AS stored_games,
       if(rules IS NULL, fresh.points_per_game, kept.points_per_game) AS stored_points
FROM fresh LEFT JOIN broken USING (player_id) LEFT JOIN bronze_players AS kept USING (player_id)
