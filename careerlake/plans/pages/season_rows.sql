WITH cells AS (
    SELECT *, first(cell_text) OVER (PARTITION BY url, marker, row_no ORDER BY cell_no) AS label,
           CASE WHEN tag = 'td' THEN stat END AS td,
           CASE WHEN regexp_full_match(cell_text, '[+-]?[0-9]+')
                THEN try_cast(cell_text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(cell_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(cell_text AS DOUBLE))
                THEN try_cast(cell_text AS DOUBLE) END AS figure
    FROM {{table_cells}}
    QUALIFY row_number() OVER (PARTITION BY url, marker, row_no, tag, stat ORDER BY cell_no) = 1
), seasons AS (
    SELECT url, marker, row_no, label,
           min(cell_text) FILTER (td = 'team_id') AS team,
           min(whole) FILTER (td = 'g') AS g,
           min(figure) FILTER (td = 'pts_per_g') AS pts_per_g,
           min(figure) FILTER (td = 'trb_per_g') AS trb_per_g,
           min(figure) FILTER (td = 'ast_per_g') AS ast_per_g,
           min(figure) FILTER (td = 'per') AS per,
           min(figure) FILTER (td = 'ws') AS ws
    FROM cells
    WHERE regexp_full_match(label, '[0-9]{4}-[0-9]{2}')
    GROUP BY url, marker, row_no, label
), advanced AS (
    SELECT url, label, per, ws FROM seasons WHERE marker = 'per'
    QUALIFY row_number() OVER (PARTITION BY url, label ORDER BY row_no) = 1
)
SELECT url, row_no, left(label, 4)::INT AS season, team, g, pts_per_g, trb_per_g, ast_per_g,
       advanced.per, advanced.ws
FROM seasons LEFT JOIN advanced USING (url, label)
WHERE marker = 'pts_per_g'
