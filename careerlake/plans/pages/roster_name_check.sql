WITH headings AS (
    SELECT url,
           regexp_extract(html, '(?is)<h1\b[^>]*>(.*?)</h1>', 1).regexp_split_to_array('<[^>]*>')
               .list_transform(lambda piece:
                   piece.replace('&nbsp;', chr(160)).replace('&lt;', '<').replace('&gt;', '>')
                        .replace('&quot;', '"').replace('&#39;', '''').replace('&amp;', '&')
                        .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               .array_to_string('') AS heading
    FROM player_pages
)
SELECT player_id, name, nullif(heading, '') AS page_name,
       CASE WHEN page_name IS NULL THEN 'no_name'
            WHEN page_name = name THEN 'same'
            WHEN regexp_replace(lower(strip_accents(page_name)), '[^\pL\p{Nd}]', '', 'g')
               = regexp_replace(lower(strip_accents(name)), '[^\pL\p{Nd}]', '', 'g') THEN 'variant'
            ELSE 'different'
       END AS verdict
FROM {{player_urls}} JOIN headings USING (url)
