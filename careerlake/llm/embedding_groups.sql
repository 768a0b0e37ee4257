WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings WHERE vec_id IS NOT NULL
    UNION
    SELECT links.vec_id, reached_id
    FROM links JOIN reached ON reached.vec_id = other_id AND reached_id < links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(reached_id) AS component_id,
    vec_id = min(reached_id) AS kept
FROM reached
GROUP BY vec_id
