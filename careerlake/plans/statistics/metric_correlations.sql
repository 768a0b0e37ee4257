WITH figures AS {{metric_values}}
SELECT a.metric AS metric_a, b.metric AS metric_b,
       count(a.metric_value + b.metric_value) AS players,
       nullif(corr(a.metric_value, b.metric_value), 'NaN'::DOUBLE) AS correlation
FROM figures AS a JOIN figures AS b ON a.player_id = b.player_id AND a.metric < b.metric
GROUP BY a.metric, b.metric
