WITH paced AS (
    SELECT fetcher_id, coalesce(status = 403, false)::INT AS blocked,
           (epoch_us(started_at) - lag(epoch_us(started_at)) OVER in_order) / 1e6 AS pause
    FROM (SELECT DISTINCT * FROM fetcher_attempts WHERE fetcher_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY fetcher_id ORDER BY started_at, request_id, attempt)
)
SELECT fetcher_id, count(*) AS attempts, count(*) FILTER (pause < 3) AS hasty,
       min(pause) AS shortest_pause,
       avg(blocked) FILTER (pause < 3) AS blocked_when_hasty,
       avg(blocked) FILTER (pause >= 3 OR pause IS NULL) AS blocked_otherwise
FROM paced
GROUP BY fetcher_id
