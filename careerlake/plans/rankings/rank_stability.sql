SELECT player_id, count(*) AS scenarios, min(place) AS best_place, max(place) AS worst_place,
       median(place::DOUBLE) AS median_place, count(*) FILTER (place <= 10) AS top_ten
FROM {{what_if_rankings}}
GROUP BY player_id
