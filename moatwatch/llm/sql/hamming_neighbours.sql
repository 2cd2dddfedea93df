WITH codes AS (
    SELECT DISTINCT vec_id, [i FOR i IN range(1, len(embedding) + 1) IF embedding[i] > 0] AS ones
    FROM embeddings WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
),
distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
        len(q.ones) + len(r.ones) - 2 * len(list_intersect(q.ones, r.ones)) AS distance
    FROM codes AS q, codes AS r WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance
FROM distances QUALIFY rank <= 10
