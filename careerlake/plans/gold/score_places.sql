-- Each player's place by score, which ties share.
SELECT player_id, era, score,
       if(score IS NULL, NULL, rank() OVER (ORDER BY round(score, 6) DESC NULLS LAST)) AS place
FROM {{weighted_score}}
