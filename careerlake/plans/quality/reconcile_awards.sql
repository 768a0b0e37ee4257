WITH wins AS (
    SELECT player_id, season,
           CASE lower(trim(award, ' ')) WHEN 'championship' THEN 'championships'
                                        WHEN 'mvp' THEN 'mvp_awards' END AS field
    FROM official_awards
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND field IS NOT NULL
), counted AS (
    SELECT player_id, field, count(DISTINCT season) AS official
    FROM (
        SELECT player_id, unnest(['championships', 'mvp_awards']) AS field
        FROM (SELECT player_id FROM bronze_players UNION SELECT player_id FROM wins)
    ) LEFT JOIN wins USING (player_id, field)
    GROUP BY player_id, field
)
SELECT player_id, field,
       CASE WHEN url IS NOT NULL THEN coalesce(if(field = 'mvp_awards', mvp_awards, championships), 0)
       END AS "stored",
       official,
       CASE WHEN url IS NULL THEN 'missing' WHEN "stored" = official THEN 'match'
            WHEN official = 0 THEN 'extra' ELSE 'mismatch' END AS status
FROM counted LEFT JOIN bronze_players USING (player_id)
