-- One row for each cleaned player and metric.
SELECT player_id, metric, era, metric_value
FROM (
    SELECT player_id, era,
           COLUMNS(* EXCLUDE (player_id, name, position, start_year, end_year, is_active, era,
                              scraped_at))::DOUBLE
    FROM {{silver_players}}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (player_id, era))))
