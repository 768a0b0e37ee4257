WITH files AS (
    SELECT object_key, try(decode(content)) AS text,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document
    FROM lake_objects
    WHERE regexp_full_match(object_key, 'bronze/players/[^/]*\.json')
), fields AS (
    SELECT object_key, key,
           CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS words,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT) END AS whole,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(value AS DOUBLE))
                THEN try_cast(value AS DOUBLE) END AS figure
    FROM (
        SELECT *, json_extract(document, '/' || key) AS value, json_type(value) AS type
        FROM (SELECT object_key, document, unnest(json_keys(document)) AS key FROM files)
    )
)
SELECT object_key, if(min(document) IS NULL, 'corrupt', 'ok') AS status,
       min(words) FILTER (key = 'player_id') AS player_id,
       min(words) FILTER (key = 'name') AS name,
       min(words) FILTER (key = 'url') AS url,
       min(whole) FILTER (key = 'games_played') AS games_played,
       min(figure) FILTER (key = 'points_per_game') AS points_per_game,
       min(figure) FILTER (key = 'rebounds_per_game') AS rebounds_per_game,
       min(figure) FILTER (key = 'assists_per_game') AS assists_per_game,
       min(figure) FILTER (key = 'true_shooting_pct') AS true_shooting_pct,
       min(figure) FILTER (key = 'player_efficiency_rating') AS player_efficiency_rating,
       min(figure) FILTER (key = 'box_plus_minus') AS box_plus_minus,
       min(figure) FILTER (key = 'win_shares') AS win_shares,
       min(figure) FILTER (key = 'win_shares_per_48') AS win_shares_per_48,
       min(figure) FILTER (key = 'value_over_replacement') AS value_over_replacement,
       min(whole) FILTER (key = 'championships') AS championships,
       min(whole) FILTER (key = 'mvp_awards') AS mvp_awards,
       min(whole) FILTER (key = 'all_star_selections') AS all_star_selections,
       min(whole) FILTER (key = 'all_nba_selections') AS all_nba_selections,
       min(words) FILTER (key = 'position') AS position,
       min(words) FILTER (key = 'years_active') AS years_active
FROM files LEFT JOIN fields USING (object_key)
GROUP BY object_key
