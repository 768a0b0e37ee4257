-- The first data cell of each stat in each career row.
SELECT url, marker, stat, cell_text
FROM {{table_cells}} JOIN {{career_row}} USING (url, marker, row_no)
WHERE tag = 'td'
QUALIFY row_number() OVER (PARTITION BY url, marker, stat ORDER BY cell_no) = 1
