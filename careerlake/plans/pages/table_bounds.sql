-- The text on either side of each page's marker, as far as the ends of the table around it.
WITH located AS (
    SELECT url, html, marker,
           coalesce(nullif(strpos(html, 'data-stat="' || marker || '"'), 0),
                    nullif(strpos(html, 'data-stat=''' || marker || ''''), 0)) AS spot
    FROM (SELECT url, html, unnest(['pts_per_g', 'per']) AS marker FROM player_pages)
), sides AS (
    SELECT *,
           regexp_extract(left(html, spot - 1), '(?is)^.*(<table.*)$', 1) AS before_marker,
           regexp_extract(substr(html, spot), '(?is)^.*?</table>') AS from_marker
    FROM located
)
SELECT url, html, marker, spot,
       CASE WHEN length(before_marker) BETWEEN 1 AND 49999 THEN before_marker END AS head,
       CASE WHEN length(from_marker) BETWEEN 1 AND 99999 THEN from_marker END AS tail
FROM sides
