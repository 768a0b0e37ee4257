SELECT url, marker, replace(replace(head || tail, '<!--', ''), '-->', '') AS table_html
FROM {{table_bounds}}
