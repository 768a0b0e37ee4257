SELECT url, marker, row_no, cell_no,
       first(section ORDER BY token_no) AS section,
       arg_min(tag, token_no) AS tag,
       regexp_extract_all(arg_min(token, token_no), '(?i)\sdata-stat=["'']([^"'']*)', 1)[1] AS stat,
       nullif(string_agg(regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '' ORDER BY token_no), '')
           AS cell_text
FROM {{table_tokens}}
WHERE in_row AND in_cell
GROUP BY url, marker, row_no, cell_no
