WITH fresh AS (
    SELECT *, NULL::TIMESTAMP AS scraped_at FROM {{player_records}}
), broken AS (
    WITH bronze_players AS (FROM fresh) SELECT * FROM {{validate_rules}}
), scored AS (
    WITH bronze_players AS (FROM fresh ANTI JOIN broken USING (player_id))
    SELECT * FROM {{weighted_score}}
)
SELECT player_id, row_number() OVER (ORDER BY round(score, 6) DESC, player_id)::INT AS place,
       name, era, score
FROM scored JOIN roster USING (player_id)
WHERE score IS NOT NULL
QUALIFY place <= 100
