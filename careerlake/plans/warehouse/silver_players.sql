SELECT player_id, name, position, games_played,
       if(isfinite(points_per_game), points_per_game, NULL) AS points_per_game,
       if(isfinite(rebounds_per_game), rebounds_per_game, NULL) AS rebounds_per_game,
       if(isfinite(assists_per_game), assists_per_game, NULL) AS assists_per_game,
       if(isfinite(true_shooting_pct), true_shooting_pct, NULL) AS true_shooting_pct,
       if(isfinite(player_efficiency_rating), player_efficiency_rating, NULL) AS player_efficiency_rating,
       if(isfinite(box_plus_minus), box_plus_minus, NULL) AS box_plus_minus,
       if(isfinite(win_shares), win_shares, NULL) AS win_shares,
       if(isfinite(win_shares_per_48), win_shares_per_48, NULL) AS win_shares_per_48,
       if(isfinite(value_over_replacement), value_over_replacement, NULL) AS value_over_replacement,
       coalesce(championships, 0) AS championships,
       coalesce(mvp_awards, 0) AS mvp_awards,
       coalesce(all_star_selections, 0) AS all_star_selections,
       coalesce(all_nba_selections, 0) AS all_nba_selections,
       years[1]::INT AS start_year,
       nullif(years[2], 'Present')::INT AS end_year,
       years[2] = 'Present' AS is_active,
       start_year // 10 * 10 AS era,
       scraped_at
FROM (
    SELECT *, CASE WHEN regexp_full_match(years_active, '[0-9]{4}-([0-9]{4}|Present)')
                   THEN string_split(years_active, '-') END AS years
    FROM bronze_players
)
