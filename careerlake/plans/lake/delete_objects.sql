SELECT object_key,
       CASE WHEN is_named IS NULL THEN 'kept' WHEN stored.sha256 IS NULL THEN 'absent' ELSE 'deleted'
       END AS action,
       if(action = 'kept', stored.size_bytes, NULL) AS size_bytes,
       if(action = 'kept', stored.sha256, NULL) AS sha256
FROM {{store_migration}} AS stored
FULL JOIN (
    SELECT DISTINCT 'bronze/players/' || player_id || '.json' AS object_key, true AS is_named
    FROM record_changes WHERE deleted
) USING (object_key)
