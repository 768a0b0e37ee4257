SELECT * FROM bronze_players WHERE player_id NOT IN (SELECT player_id FROM record_changes WHERE deleted)
