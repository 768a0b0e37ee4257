-- Every player's score under every scenario that gives them one.
WITH raw AS (
    SELECT scenario, player_id, sum(z * weight) / sum(weight) AS raw_score
    FROM {{weighted_zscores}}
    GROUP BY scenario, player_id
), ranges AS (
    SELECT scenario, min(raw_score) AS lowest, max(raw_score) AS highest FROM raw GROUP BY scenario
)
SELECT raw.*, if(highest - lowest < 1e-9, 50, 100 * (raw_score - lowest) / (highest - lowest)) AS score
FROM raw JOIN ranges USING (scenario)
