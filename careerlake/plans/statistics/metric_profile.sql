WITH figures AS (
    SELECT metric, figure, if(isfinite(figure), figure, NULL) AS usable
    FROM (
        SELECT COLUMNS(* EXCLUDE (player_id, name, url, position, years_active, scraped_at))::DOUBLE
        FROM bronze_players
    ) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
)
SELECT metric, count(*) FILTER (figure IS NULL) AS nulls,
       count(*) FILTER (NOT isfinite(figure)) AS non_finite, count(usable) AS finite,
       min(usable) AS minimum, quantile_cont(usable, 0.25) AS q1, quantile_cont(usable, 0.5) AS median,
       quantile_cont(usable, 0.75) AS q3, max(usable) AS maximum,
       avg(usable) AS mean, stddev_pop(usable) AS std_dev
FROM figures
GROUP BY metric
