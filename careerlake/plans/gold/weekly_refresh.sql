WITH merged AS {{stream_bronze_changes}}, refreshed AS (
    WITH bronze_players AS (FROM merged) SELECT * FROM {{score_places}}
)
SELECT refreshed.*, earlier.place AS previous_place, earlier.place - refreshed.place AS places_gained
FROM refreshed LEFT JOIN {{score_places}} AS earlier USING (player_id)
