SELECT child_table, player_id, parent_table, count(*) AS child_rows
FROM (
    SELECT 'bronze_players' AS child_table, player_id, 'roster' AS parent_table
    FROM bronze_players ANTI JOIN roster USING (player_id)
    UNION ALL
    SELECT 'season_lines', player_id, 'roster' FROM season_lines ANTI JOIN roster USING (player_id)
    UNION ALL
    SELECT 'official_awards', player_id, 'roster' FROM official_awards ANTI JOIN roster USING (player_id)
    UNION ALL
    SELECT 'player_vectors', player_id, 'bronze_players'
    FROM player_vectors ANTI JOIN bronze_players USING (player_id)
    UNION ALL
    SELECT 'roster', player_id, 'bronze_players' FROM roster ANTI JOIN bronze_players USING (player_id)
)
WHERE player_id IS NOT NULL
GROUP BY ALL
