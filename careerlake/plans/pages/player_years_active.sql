SELECT url,
       regexp_replace(
           coalesce(regexp_extract_all(html, '[0-9]{4}[\s\pZ]*-[\s\pZ]*[0-9]{4}')[1],
                    regexp_extract_all(html, '[0-9]{4}[\s\pZ]*-[\s\pZ]*Present')[1]),
           '[\s\pZ]', '', 'g'
       ) AS years_active
FROM player_pages
