WITH scored AS (
    SELECT player_id, name, silver.era, position, score, unnest(['overall', 'era', 'position']) AS board
    FROM {{silver_players}} AS silver JOIN {{weighted_score}} USING (player_id)
    WHERE score IS NOT NULL
)
SELECT board, player_id,
       row_number() OVER (
           PARTITION BY board, if(board = 'era', era, NULL), if(board = 'position', position, NULL)
           ORDER BY round(score, 6) DESC, player_id
       )::INT AS place,
       name, era, position, score
FROM scored
WHERE board <> 'position' OR position IS NOT NULL
QUALIFY place <= if(board = 'overall', 100, 10)
