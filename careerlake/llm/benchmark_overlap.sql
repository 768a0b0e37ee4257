WITH texts AS (
    SELECT true AS is_item, item_id::VARCHAR AS item_id, NULL::BIGINT AS doc_id, text FROM benchmark
    UNION ALL
    SELECT DISTINCT false, NULL, doc_id, text FROM documents WHERE doc_id IS NOT NULL
), worded AS (
    SELECT * EXCLUDE text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(greatest(len(words) - 12, 1)),
        lambda skipped: array_to_string(words[skipped + 1 : skipped + 13], ' '))) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1),
        lambda skipped: array_to_string(words[skipped + 1 : skipped + width], ' '))) AS phrase
    FROM worded JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE NOT is_item)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
