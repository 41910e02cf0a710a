WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([two[1] * two[2] FOR two IN list_zip(query.levels, other.levels)]), 0)
               ::BIGINT AS score
    FROM quantized AS query JOIN quantized AS other ON other.vec_id != query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
