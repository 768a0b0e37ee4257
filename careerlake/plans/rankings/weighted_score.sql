SELECT player_id, era, raw_score, score
FROM {{silver_players}}
LEFT JOIN (FROM {{scenario_scores}} WHERE scenario = 'baseline') USING (player_id)
