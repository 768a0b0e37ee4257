SELECT player_id, name,
       CASE WHEN player_id <> ''
            THEN 'https://stats.example/players/' || lower(player_id[1]) || '/' || player_id || '.html'
       END AS url
FROM roster
