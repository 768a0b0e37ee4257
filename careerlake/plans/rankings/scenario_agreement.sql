WITH places AS {{what_if_rankings}}
SELECT a.scenario AS scenario_a, b.scenario AS scenario_b, count(*) AS players,
       nullif(corr(a.place, b.place), 'NaN'::DOUBLE) AS place_correlation,
       count(*) FILTER (a.place <= 100 AND b.place <= 100) AS shared_top
FROM places AS a JOIN places AS b ON a.player_id = b.player_id AND a.scenario < b.scenario
GROUP BY a.scenario, b.scenario
