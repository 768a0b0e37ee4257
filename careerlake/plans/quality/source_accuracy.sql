WITH page AS (
    WITH bronze_players AS (SELECT *, NULL AS scraped_at FROM {{player_records}})
    SELECT * FROM {{field_texts}}
)
SELECT field, count(*) AS compared,
       count(*) FILTER (kept.text IS NOT DISTINCT FROM page.text) AS matches,
       count(*) FILTER (kept.text <> page.text) AS mismatches,
       count(kept.text) FILTER (page.text IS NULL) AS only_stored,
       count(page.text) FILTER (kept.text IS NULL) AS only_source,
       matches / compared AS accuracy,
       accuracy >= 0.995 AS meets_target
FROM {{field_texts}} AS kept JOIN page USING (player_id, field)
GROUP BY field
