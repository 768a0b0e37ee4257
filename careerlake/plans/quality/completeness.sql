SELECT *, present / nullif(expected, 0) AS share, share >= 0.98 AS meets_target
FROM (
    SELECT 'record' AS item, count(*) AS expected, count(url) AS present
    FROM roster LEFT JOIN bronze_players USING (player_id)
    UNION ALL
    SELECT field, count(*), count(text) FROM {{field_texts}} JOIN roster USING (player_id) GROUP BY field
)
