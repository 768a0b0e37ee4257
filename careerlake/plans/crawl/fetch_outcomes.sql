WITH requests AS (
    SELECT request_id, url,
           coalesce(
               min(attempt) FILTER (attempt BETWEEN 1 AND 3 AND (status = 404 OR status BETWEEN 200 AND 399)),
               max(attempt) FILTER (attempt BETWEEN 1 AND 3)
           ) AS attempt
    FROM fetch_log
    GROUP BY request_id, url
)
SELECT request_id, url,
       CASE WHEN status = 404 THEN 'not_found' WHEN status BETWEEN 200 AND 399 THEN 'ok'
            ELSE 'exhausted' END AS outcome,
       coalesce(attempt, 0) AS attempts,
       fetched_at AS finished_at,
       CASE WHEN outcome = 'ok' THEN length(html) END AS html_length
FROM requests LEFT JOIN (SELECT DISTINCT * FROM fetch_log) USING (request_id, url, attempt)
