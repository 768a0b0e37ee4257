WITH known AS (SELECT DISTINCT * FROM season_lines WHERE isfinite(ws))
SELECT player_id, count(DISTINCT known.season) AS seasons, round(sum(ws), 6) AS career_ws,
       peak_start, round(sum(ws) FILTER (known.season::BIGINT - peak_start BETWEEN 0 AND 4), 6) AS peak_ws,
       if(career_ws > 0, peak_ws / career_ws, NULL) AS peak_share
FROM (SELECT DISTINCT player_id, season AS peak_start FROM known) JOIN known USING (player_id)
GROUP BY player_id, peak_start
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY peak_ws DESC, peak_start) = 1
