-- Every non-null z-score with the usable weight that each scenario gives its metric.
SELECT scenario, player_id, metric, z, weight
FROM {{era_zscores}} JOIN (
    SELECT scenario, metric, sum(weight) AS weight
    FROM weight_sets
    WHERE isfinite(weight) AND weight > 0
    GROUP BY scenario, metric
) USING (metric)
WHERE z IS NOT NULL
