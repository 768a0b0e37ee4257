SELECT *, failures = 0 AS passed
FROM (
    SELECT rule_name AS test_name, (SELECT count(*) FROM bronze_players) AS checked,
           count(player_id) AS failures
    FROM unnest(['player_id_format', 'true_shooting_range', 'box_plus_minus_range']) AS rules (rule_name)
    LEFT JOIN {{validate_rules}} USING (rule_name)
    GROUP BY rule_name
    UNION ALL
    SELECT 'score_range', count(score), count(*) FILTER (round(score, 6) NOT BETWEEN 0 AND 100)
    FROM {{weighted_score}}
    UNION ALL
    SELECT field || '_match', count(status), count(*) FILTER (status <> 'match')
    FROM unnest(['championships', 'mvp_awards']) AS fields (field)
    LEFT JOIN {{reconcile_awards}} USING (field)
    GROUP BY field
    UNION ALL
    SELECT 'roster_reference', count(*), count(*) - count(roster.name)
    FROM bronze_players LEFT JOIN roster USING (player_id)
)
