SELECT * EXCLUDE (change_id, changed_at, received_at, deleted), changed_at AS scraped_at, change_id
FROM record_changes
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT deleted
UNION ALL
SELECT *, NULL FROM bronze_players ANTI JOIN record_changes USING (player_id)
