WITH figures AS (
    SELECT change_id, changed_at, player_id, metric, CASE WHEN isfinite(figure) THEN figure END AS new_value
    FROM (
        SELECT DISTINCT change_id, changed_at, player_id,
               COLUMNS(* EXCLUDE (change_id, changed_at, received_at, deleted,
                                  player_id, name, url, position, years_active))::DOUBLE
        FROM record_changes
        WHERE NOT deleted
    ) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (change_id, changed_at, player_id))))
), paired AS (
    SELECT *, lag(new_value) OVER in_order AS old_value
    FROM figures
    WINDOW in_order AS (PARTITION BY player_id, metric ORDER BY changed_at, change_id)
    QUALIFY row_number() OVER in_order > 1
)
SELECT change_id, metric, player_id, old_value, new_value,
       CASE WHEN new_value IS NULL THEN 'lost' WHEN old_value IS NULL THEN 'gained'
            WHEN new_value > old_value THEN 'up' ELSE 'down' END AS kind
FROM paired
WHERE old_value IS DISTINCT FROM new_value
