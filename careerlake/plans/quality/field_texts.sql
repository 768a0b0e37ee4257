-- Each field that a page supplies as text, with NaN and infinities as null and one zero.
SELECT player_id, field,
       CASE WHEN field IN ('position', 'years_active') THEN spelled
            WHEN try_cast(spelled AS DOUBLE) = 0 THEN '0'
            WHEN isfinite(try_cast(spelled AS DOUBLE)) THEN spelled END AS text
FROM (SELECT COLUMNS(* EXCLUDE (name, url, scraped_at))::VARCHAR FROM bronze_players)
UNPIVOT INCLUDE NULLS (spelled FOR field IN (COLUMNS(* EXCLUDE (player_id))))
