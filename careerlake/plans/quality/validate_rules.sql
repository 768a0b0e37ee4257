SELECT player_id, 'player_id_format' AS rule_name
FROM bronze_players WHERE NOT regexp_full_match(player_id, '[a-z]+[0-9]+')
UNION ALL
SELECT player_id, 'true_shooting_range'
FROM bronze_players WHERE true_shooting_pct NOT BETWEEN 0.3 AND 0.7 OR isnan(true_shooting_pct)
UNION ALL
SELECT player_id, 'box_plus_minus_range'
FROM bronze_players WHERE box_plus_minus NOT BETWEEN -10 AND 15 OR isnan(box_plus_minus)
