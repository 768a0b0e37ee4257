WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY player_id ORDER BY changed_at)
                           + INTERVAL 7 DAY AS follows_gap
    FROM (SELECT DISTINCT change_id, player_id, changed_at FROM record_changes WHERE NOT deleted)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY player_id ORDER BY changed_at) AS spell
    FROM marked
)
SELECT player_id, min(changed_at) AS spell_start, max(changed_at) + INTERVAL 7 DAY AS fresh_until,
       count(*) AS writes
FROM numbered
GROUP BY player_id, spell
