SELECT *,
       row_number() OVER (PARTITION BY player_id ORDER BY round(contribution, 6) DESC, metric)::INT
           AS strength_no
FROM (
    SELECT player_id, metric, weight / sum(weight) OVER (PARTITION BY player_id) AS weight_share,
           weight_share * z AS contribution
    FROM {{weighted_zscores}}
    WHERE scenario = 'baseline'
)
