WITH uses AS (
    SELECT url, unnest(regexp_extract_all(html, 'data-stat=("\w+"|''\w+'')', 1)) AS quoted
    FROM player_pages
)
SELECT quoted[2:-2] AS stat, count(*) AS occurrences, count(DISTINCT url) AS pages,
       count(DISTINCT url) / (SELECT count(*) FROM player_pages) AS share,
       stat IN ('g', 'pts_per_g', 'trb_per_g', 'ast_per_g',
                'per', 'ts_pct', 'bpm', 'ws', 'ws_per_48', 'vorp') AS is_collected
FROM uses
GROUP BY stat
