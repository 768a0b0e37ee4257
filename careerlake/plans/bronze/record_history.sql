WITH states AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (change_id, changed_at, received_at))) AS state
    FROM (SELECT DISTINCT * FROM record_changes)
), turns AS (
    SELECT *, row_number() OVER in_order AS step, count(*) OVER (PARTITION BY player_id) AS steps
    FROM states
    WINDOW in_order AS (PARTITION BY player_id ORDER BY changed_at, change_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_order
)
SELECT * EXCLUDE (change_id, changed_at, received_at, deleted, state, step, steps),
       count(*) FILTER (NOT deleted) OVER in_order AS version_no,
       changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current,
       coalesce(lead(step) OVER in_order, steps + 1) - step AS writes
FROM turns
WINDOW in_order AS (PARTITION BY player_id ORDER BY step)
QUALIFY NOT deleted
