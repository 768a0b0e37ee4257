SELECT player_id, metric, era, count(*) OVER (PARTITION BY era, metric) AS peers,
       100 * (rank() OVER (PARTITION BY era, metric ORDER BY metric_value) - 1
              + count(*) OVER (PARTITION BY era, metric, metric_value) / 2) / peers AS percentile
FROM {{metric_values}}
WHERE era IS NOT NULL AND metric_value IS NOT NULL
