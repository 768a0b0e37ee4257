SELECT player_id, max(moment) AS updated_at,
       (epoch_us(TIMESTAMP '2025-03-31 08:00:00') - epoch_us(updated_at)) // 1000000 AS age_seconds,
       age_seconds > 604800 AS is_stale
FROM (
    SELECT player_id, scraped_at AS moment FROM bronze_players
    UNION ALL
    SELECT player_id, changed_at FROM record_changes WHERE NOT deleted
)
WHERE moment <= TIMESTAMP '2025-03-31 08:00:00'
GROUP BY player_id
