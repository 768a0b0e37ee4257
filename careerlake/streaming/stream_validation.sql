WITH checked AS (
    SELECT DISTINCT change_id, changed_at,
           NOT regexp_full_match(player_id, '[a-z]+[0-9]+') AS id_fails,
           true_shooting_pct NOT BETWEEN 0.3 AND 0.7 OR isnan(true_shooting_pct) AS shooting_fails,
           box_plus_minus NOT BETWEEN -10 AND 15 OR isnan(box_plus_minus) AS impact_fails
    FROM record_changes
    WHERE NOT deleted
)
SELECT date_trunc('week', changed_at - INTERVAL 8 HOUR) + INTERVAL 8 HOUR AS week_start,
       count(*) AS writes, count(*) FILTER (id_fails) AS bad_id,
       count(*) FILTER (shooting_fails) AS bad_true_shooting,
       count(*) FILTER (impact_fails) AS bad_box_plus_minus,
       count(*) FILTER (id_fails OR shooting_fails OR impact_fails) AS quarantined
FROM checked
GROUP BY week_start
