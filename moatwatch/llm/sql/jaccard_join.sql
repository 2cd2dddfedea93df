WITH RECURSIVE shingles AS (
    SELECT doc_id, len(distinct_shingles) AS size, unnest(distinct_shingles) AS shingle
    FROM (
        SELECT doc_id, list_distinct(
            [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]
        ) AS distinct_shingles
        FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\s\pZ]+') AS w FROM documents)
        WHERE len(w) > 0
    )
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT r.doc_id, l.other FROM reached AS r JOIN links AS l ON l.doc_id = r.member
)
SELECT doc_id, class_id, class_size, coalesce(n, 0) AS n_links, doc_id <> class_id AS is_duplicate
FROM (SELECT doc_id, min(member) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n FROM links GROUP BY doc_id) USING (doc_id)
