WITH places AS (
    SELECT scenario, player_id, score,
           rank() OVER (PARTITION BY scenario ORDER BY round(score, 6) DESC) AS place
    FROM {{scenario_scores}}
)
SELECT places.*, baseline.place AS baseline_place, baseline.place - places.place AS places_gained
FROM places LEFT JOIN (FROM places WHERE scenario = 'baseline') AS baseline USING (player_id)
