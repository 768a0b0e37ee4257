SELECT * EXCLUDE (failed_fields)
FROM {{player_urls}}
JOIN {{coerce_types}} USING (url)
JOIN {{player_position}} USING (url)
JOIN {{player_years_active}} USING (url)
