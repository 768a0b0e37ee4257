SELECT *,
       CASE WHEN era IS NULL OR metric_value IS NULL THEN NULL
            WHEN min(metric_value) OVER peers = max(metric_value) OVER peers THEN 0
            ELSE (metric_value - avg(metric_value) OVER peers) / stddev_pop(metric_value) OVER peers
       END AS z
FROM {{metric_values}}
WINDOW peers AS (PARTITION BY era, metric)
