WITH players AS (
    SELECT player_id, listed.url,
           greatest(max(scraped_at) FILTER (scraped_at <= TIMESTAMP '2025-03-31 08:00:00'),
                    max(finished_at) FILTER (outcome = 'ok'
                                             AND finished_at <= TIMESTAMP '2025-03-31 08:00:00'))
               AS last_success
    FROM {{player_urls}} AS listed
    LEFT JOIN {{fetch_outcomes}} USING (url)
    LEFT JOIN bronze_players USING (player_id)
    WHERE player_id <> ''
    GROUP BY player_id, listed.url
)
SELECT player_id, url, if(last_success IS NULL, 'missing', 'stale') AS reason, last_success,
       row_number() OVER (ORDER BY last_success NULLS FIRST, player_id) AS queue_no
FROM players
WHERE last_success IS NULL OR last_success < TIMESTAMP '2025-03-24 08:00:00'
