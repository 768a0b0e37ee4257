WITH batch AS (
    SELECT * EXCLUDE (change_id, changed_at, received_at, deleted), changed_at AS scraped_at
    FROM record_changes
    WHERE NOT deleted
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM bronze_players ANTI JOIN batch USING (player_id)
