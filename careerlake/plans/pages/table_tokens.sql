-- Every tag and piece of text in each table, with the section, row and cell that it lies in.
WITH split AS (
    SELECT url, marker,
           regexp_extract_all(table_html, '<[A-Za-z/](?:"[^"]*"|''[^'']*''|[^>])*>|<?[^<]*') AS tokens
    FROM {{table_by_marker}}
), tokens AS (
    SELECT url, marker, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM split
), named AS (
    SELECT *, lower(regexp_extract(token, '^<(/?[A-Za-z0-9]+)', 1)) AS tag FROM tokens
), placed AS (
    SELECT *,
           count(*) FILTER (tag = 'tr') OVER so_far AS row_no,
           count(*) FILTER (tag IN ('thead', 'tbody', 'tfoot')) OVER so_far AS section_no,
           arg_max(tag, token_no) FILTER (ltrim(tag, '/') IN ('thead', 'tbody', 'tfoot'))
               OVER so_far AS section_tag,
           arg_max(tag, token_no) FILTER (ltrim(tag, '/') = 'tr') OVER so_far = 'tr' AS in_row,
           arg_max(tag, token_no) FILTER (ltrim(tag, '/') IN ('td', 'th'))
               OVER so_far IN ('td', 'th') AS in_cell
    FROM named
    WINDOW so_far AS (PARTITION BY url, marker ORDER BY token_no)
)
SELECT url, marker, token_no, token, tag, row_no::INT AS row_no, section_no, in_row, in_cell,
       CASE WHEN section_tag NOT LIKE '/%' THEN section_tag END AS section,
       count(*) FILTER (tag IN ('td', 'th'))
           OVER (PARTITION BY url, marker, row_no ORDER BY token_no)::INT AS cell_no,
       CASE WHEN tag = '' THEN
           token.replace('&nbsp;', chr(160)).replace('&lt;', '<').replace('&gt;', '>')
                .replace('&quot;', '"').replace('&#39;', '''').replace('&amp;', '&')
       END AS text
FROM placed
