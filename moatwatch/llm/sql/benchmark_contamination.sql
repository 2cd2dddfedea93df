-- For texts without Chinese or Japanese characters.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
),
words AS (SELECT *, regexp_extract_all(lower(text), '[\pL\pN]+') AS w FROM texts),
items AS (SELECT *, least(len(w), 5) AS width FROM words WHERE kind = 'item' AND len(w) >= 3),
shingles AS (
    SELECT kind, id, len(distinct_shingles) AS size, unnest(distinct_shingles) AS shingle
    FROM (
        SELECT kind, id, list_distinct(
            [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]
        ) AS distinct_shingles
        FROM (
            SELECT * FROM items UNION ALL
            SELECT * FROM words, (SELECT DISTINCT width FROM items) WHERE kind = 'document'
        )
    )
),
runs AS (
    SELECT kind, id, hash(w) AS wording,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS run
    FROM words
),
own_runs AS (
    FROM runs WHERE kind = 'item' QUALIFY count(DISTINCT wording) OVER (PARTITION BY run) <= 16
),
quoted AS (
    SELECT DISTINCT d.id AS doc_id, i.id AS item_id
    FROM runs AS d JOIN own_runs AS i USING (run) WHERE d.kind = 'document'
),
shared AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS containment
    FROM shingles AS d JOIN shingles AS i USING (shingle)
    WHERE d.kind = 'document' AND i.kind = 'item'
    GROUP BY d.id, i.id, i.size
),
contained AS (
    SELECT * FROM shared AS s
    WHERE containment >= 0.8 OR EXISTS (
        FROM quoted AS q WHERE q.doc_id = s.doc_id AND q.item_id IS NOT DISTINCT FROM s.item_id
    )
)
SELECT doc_id, n IS NOT NULL AS contaminated, coalesce(n, 0) AS n_items, best AS item_id,
    most AS containment,
    CASE WHEN most >= 0.8 THEN 'containment' WHEN most < 0.8 THEN 'run' END AS rule
FROM documents LEFT JOIN (
    SELECT doc_id, count(*) AS n, first(item_id ORDER BY containment DESC, item_id) AS best,
        max(containment) AS most
    FROM contained GROUP BY doc_id
) USING (doc_id)
