SELECT date_trunc('week', finished_at - INTERVAL 8 HOUR) + INTERVAL 8 HOUR AS week_start,
       count(*) AS requests,
       count(*) FILTER (outcome = 'ok') AS ok,
       count(*) FILTER (outcome = 'not_found') AS not_found,
       count(*) FILTER (outcome = 'exhausted') AS exhausted,
       count(*) FILTER (outcome = 'ok' AND attempts > 1) AS rescued,
       ok / requests AS reliability,
       reliability >= 0.995 AS meets_target
FROM {{fetch_outcomes}}
WHERE finished_at IS NOT NULL
GROUP BY week_start
