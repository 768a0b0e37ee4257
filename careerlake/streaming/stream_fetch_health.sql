SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status BETWEEN 200 AND 399) AS ok,
       count(*) FILTER (status = 403) AS blocked,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status IS NULL) AS transport_errors,
       attempts - ok - blocked - not_found - transport_errors AS other_errors,
       avg(elapsed_ms) AS mean_elapsed_ms,
       count(*) FILTER (logged_at > fetched_at + INTERVAL 1 HOUR) AS late_lines
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY hour_start
