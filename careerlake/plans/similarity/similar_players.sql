WITH usable AS MATERIALIZED (
    SELECT player_id, embedding::DOUBLE[] AS vector
    FROM player_vectors
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT probe.player_id, other.player_id AS neighbor_id,
           list_cosine_similarity(probe.vector, other.vector) AS similarity
    FROM watchlist JOIN usable AS probe USING (player_id)
    JOIN usable AS other ON other.player_id <> probe.player_id
)
SELECT player_id,
       row_number() OVER (PARTITION BY player_id ORDER BY round(similarity, 6) DESC, neighbor_id)::INT
           AS place,
       neighbor_id, similarity
FROM pairs
QUALIFY place <= 10
