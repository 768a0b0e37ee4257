WITH merged AS {{stream_bronze_changes}}, cleaned AS (
    WITH bronze_players AS (FROM merged) SELECT * FROM {{silver_players}}
)
SELECT era, row_number() OVER (PARTITION BY era ORDER BY win_shares DESC, player_id)::INT AS place,
       player_id, win_shares
FROM cleaned
WHERE era IS NOT NULL AND win_shares IS NOT NULL
QUALIFY place <= 10
