WITH attempts AS (
    SELECT *,
           CASE WHEN lag(attempt) OVER earlier = attempt - 1
                THEN floor(epoch(fetched_at - lag(fetched_at) OVER earlier))::BIGINT END AS waited_seconds,
           greatest(3, if(lag(status) OVER earlier = 403, 2, 1) * pow(2, attempt - 2)) AS due_seconds,
           bool_or(status = 404 OR status BETWEEN 200 AND 399) OVER earlier AS was_answered
    FROM (SELECT DISTINCT * FROM fetch_log)
    WINDOW earlier AS (
        PARTITION BY request_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * FROM (
    SELECT request_id, attempt,
           unnest([
               CASE WHEN was_answered THEN 'after_final_answer' END,
               CASE WHEN attempt > 3 THEN 'beyond_limit' END,
               CASE WHEN attempt > 1 AND waited_seconds IS NULL THEN 'previous_not_logged' END,
               CASE WHEN waited_seconds < due_seconds THEN 'too_soon' END
           ]) AS violation,
           url, waited_seconds
    FROM attempts
)
WHERE violation IS NOT NULL
