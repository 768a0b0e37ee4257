SELECT player_id, 'bronze/players/' || player_id || '.json' AS object_key,
       'bronze/players/' || player_id || '.json' IN (SELECT object_key FROM lake_objects) AS is_stored
FROM roster
