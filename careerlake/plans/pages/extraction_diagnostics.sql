SELECT marker,
       CASE WHEN coalesce(html, '') = '' THEN 'no_html'
            WHEN spot IS NULL THEN 'no_marker'
            WHEN head IS NULL THEN 'no_table_start'
            WHEN tail IS NULL THEN 'no_table_end'
            ELSE coalesce(found_by, 'no_career_row')
       END AS stage,
       count(*) AS pages,
       count(*) / (SELECT count(*) FROM player_pages) AS share,
       min(url) AS example_url
FROM {{table_bounds}} LEFT JOIN {{career_row}} USING (url, marker)
GROUP BY marker, stage
