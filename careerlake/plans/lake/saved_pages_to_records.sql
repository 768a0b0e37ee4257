WITH saved AS (
    SELECT object_key, html, player_id, url,
           CASE WHEN player_id IS NULL THEN 'unmatched' WHEN html IS NULL THEN 'unreadable'
                WHEN 'bronze/players/' || player_id || '.json' IN (SELECT object_key FROM lake_objects)
                THEN 'replaced' ELSE 'inserted' END AS action
    FROM {{lake_scan}} LEFT JOIN {{player_urls}}
      ON object_key = 'raw/pages/' || lower(player_id[1]) || '/' || player_id || '.html'
), extracted AS (
    WITH player_pages AS (SELECT url, html FROM saved WHERE action IN ('replaced', 'inserted'))
    SELECT * FROM {{player_records}}
)
SELECT object_key, action, saved.player_id, extracted.* EXCLUDE (player_id)
FROM saved LEFT JOIN extracted USING (player_id)
