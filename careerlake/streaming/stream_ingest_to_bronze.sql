WITH player_pages AS (
    SELECT url, html, fetched_at AS scraped_at
    FROM fetch_log
    WHERE attempt BETWEEN 1 AND 3 AND status BETWEEN 200 AND 399
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC, attempt DESC) = 1
)
SELECT * EXCLUDE (html) FROM {{player_records}} JOIN player_pages USING (url)
