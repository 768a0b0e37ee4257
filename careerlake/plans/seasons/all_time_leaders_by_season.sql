WITH known AS (SELECT DISTINCT * FROM season_lines WHERE isfinite(ws)), careers AS (
    SELECT calendar.season, player_id, round(sum(ws), 6) AS career_ws,
           bool_or(known.season = calendar.season) AS played
    FROM (SELECT DISTINCT season FROM known) AS calendar JOIN known ON known.season <= calendar.season
    GROUP BY calendar.season, player_id
)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY career_ws DESC, player_id)::INT AS place,
       player_id, career_ws, played
FROM careers
QUALIFY place <= 10
