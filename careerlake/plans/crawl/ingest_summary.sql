WITH players AS (
    SELECT player_id, count(*) FILTER (outcome = 'ok') AS oks,
           count(*) FILTER (outcome = 'not_found') AS misses, count(outcome) AS requests
    FROM {{player_urls}} LEFT JOIN {{fetch_outcomes}} USING (url)
    GROUP BY player_id
)
SELECT count(*) AS total, count(*) FILTER (oks > 0) AS successful, count(*) FILTER (oks = 0) AS failed,
       count(*) FILTER (oks = 0 AND misses > 0) AS not_found,
       count(*) FILTER (oks = 0 AND misses = 0 AND requests > 0) AS exhausted,
       count(*) FILTER (requests = 0) AS never_tried
FROM players
