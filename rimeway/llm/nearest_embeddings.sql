WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, c.vector) DESC, c.vec_id
       )::INT AS rank,
       c.vec_id,
       list_inner_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q
JOIN vectors c ON c.vec_id != q.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
