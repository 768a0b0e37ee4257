SELECT url,
       [
           regexp_extract(html, 'Position:[\s\pZ]*<strong>([^<]+)</strong>', 1),
           regexp_extract(html, 'Position:[\s\pZ]*([A-Z][a-z]+[\s\pZ]+[A-Z][a-z]+)', 1),
           regexp_extract(html, 'Position:[\s\pZ]*([A-Z][a-z]+)', 1)
       ].list_transform(lambda found: regexp_extract(found, '^[^▪•]*'))
        .list_transform(lambda found: regexp_replace(found, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        .list_filter(lambda found: length(found) BETWEEN 1 AND 29)[1] AS position
FROM player_pages
