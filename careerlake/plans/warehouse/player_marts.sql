SELECT player_id, name, position, start_year, end_year, is_active, era, era || 's' AS era_label,
       nullif(count(era) OVER (PARTITION BY era), 0) AS era_players,
       * EXCLUDE (player_id, name, position, start_year, end_year, is_active, era, scraped_at)
FROM {{silver_players}}
