WITH marked AS (
    SELECT *, html IS DISTINCT FROM lag(html)
                  OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS is_new
    FROM (SELECT DISTINCT * FROM fetch_log WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_new)
                  OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS version_no
    FROM marked
)
SELECT url, version_no, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS fetches, sha256(min(html)) AS sha256
FROM numbered
GROUP BY url, version_no
