WITH spaced AS (SELECT url, regexp_replace(html, '[\s\pZ]+', ' ', 'g') AS page FROM player_pages)
SELECT url,
       try_cast(coalesce(regexp_extract_all(page, '([0-9]+) ?[×x] ?NBA [Cc]hamp', 1)[1],
                         '0') AS BIGINT) AS championships,
       try_cast(coalesce(regexp_extract_all(page, '([0-9]+) ?[×x] ?NBA Most Valuable Player', 1)[1],
                         regexp_extract_all(page, '([0-9]+) ?[×x] ?NBA MVP', 1)[1],
                         regexp_extract_all(page, '([0-9]+) ?[×x] ?MVP[ <]', 1)[1],
                         '0') AS BIGINT) AS mvp_awards,
       try_cast(coalesce(regexp_extract_all(page, '([0-9]+) ?[×x] ?NBA All-Star', 1)[1],
                         regexp_extract_all(page, '([0-9]+) ?[×x] ?All-Star', 1)[1],
                         '0') AS BIGINT) AS all_star_selections,
       try_cast(coalesce(regexp_extract_all(page, '([0-9]+) ?[×x] ?All-NBA', 1)[1],
                         '0') AS BIGINT) AS all_nba_selections
FROM spaced
