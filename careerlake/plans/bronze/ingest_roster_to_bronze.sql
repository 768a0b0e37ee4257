WITH player_pages AS (
    SELECT line.url, line.html, line.fetched_at AS scraped_at
    FROM {{fetch_outcomes}} AS request
    JOIN fetch_log AS line ON line.request_id = request.request_id AND line.attempt = request.attempts
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY line.url ORDER BY finished_at DESC, line.request_id DESC) = 1
), fresh AS (
    SELECT * EXCLUDE (html) FROM {{player_records}} JOIN player_pages USING (url)
)
SELECT *, if(player_id IN (SELECT player_id FROM bronze_players), 'replaced', 'inserted') AS action
FROM fresh
UNION ALL
SELECT *, 'kept' FROM bronze_players ANTI JOIN fresh USING (player_id)
