WITH bronze_players AS (
    SELECT decoded.*, modified_at AS scraped_at
    FROM {{bronze_scan}} AS decoded JOIN lake_objects USING (object_key)
    WHERE name IS NOT NULL AND url IS NOT NULL AND object_key = 'bronze/players/' || player_id || '.json'
)
SELECT * FROM {{silver_players}}
