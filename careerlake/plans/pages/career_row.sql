WITH tokens AS (
    SELECT *, section_no = min(section_no) OVER (PARTITION BY url, marker, section) AS in_first_section
    FROM {{table_tokens}}
), table_rows AS (
    SELECT url, marker, row_no,
           bool_or(tag = 'td') AND bool_and(in_first_section) AND regexp_matches(
               string_agg(text, '' ORDER BY token_no), 'Career|^[\s\pZ]*[0-9]+[\s\pZ]+Yrs'
           ) AS qualifies,
           CASE WHEN qualifies AND min(section) = 'tfoot' THEN 1
                WHEN qualifies AND min(section) = 'tbody' THEN 2
                WHEN regexp_matches(arg_min(token, token_no), '(?i)\sclass=["''][^"'']*career') THEN 3
           END AS rule_no
    FROM tokens
    WHERE in_row
    GROUP BY url, marker, row_no
)
SELECT url, marker, ['footer', 'body', 'class'][rule_no] AS found_by, row_no, cell_text AS label
FROM table_rows LEFT JOIN (FROM {{table_cells}} WHERE cell_no = 1) USING (url, marker, row_no)
WHERE rule_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url, marker ORDER BY rule_no, row_no) = 1
