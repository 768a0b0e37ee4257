WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS step
    FROM (SELECT DISTINCT * FROM fetch_log)
)
SELECT url, last(status ORDER BY step) AS last_status, max(fetched_at) AS last_fetched_at,
       max(fetched_at) FILTER (status BETWEEN 200 AND 399) AS last_ok_at,
       count(*) - coalesce(max(step) FILTER (status BETWEEN 200 AND 399), 0) AS failures_since
FROM ordered
GROUP BY url
