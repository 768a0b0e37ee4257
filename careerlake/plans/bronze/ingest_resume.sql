SELECT roster.player_id,
       CASE WHEN kept.status = 'ok' THEN 'skipped' WHEN fresh.url IS NULL THEN 'failed'
            WHEN kept.status = 'corrupt' THEN 'repaired' ELSE 'written' END AS action,
       if(action = 'skipped', kept.games_played, fresh.games_played) AS games_played,
       if(action = 'skipped', kept.points_per_game, fresh.points_per_game) AS points_per_game,
       if(action = 'skipped', kept.win_shares, fresh.win_shares) AS win_shares
FROM roster
LEFT JOIN {{bronze_scan}} AS kept ON object_key = 'bronze/players/' || roster.player_id || '.json'
LEFT JOIN {{player_records}} AS fresh ON fresh.player_id = roster.player_id
