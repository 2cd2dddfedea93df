WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )),
        '[^\x20\x09]+'
    ) AS words
    FROM documents
),
starts AS (SELECT lang, words, generate_subscripts(words, 1) AS start FROM pieces),
counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM starts, range(1, 6) AS sizes(size)
    WHERE start + size - 1 <= len(starts.words)
    GROUP BY ALL
),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 100
),
weakest_cuts AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) AS c
    JOIN counts AS head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts AS tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    JOIN totals ON totals.lang = c.lang
    WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.a >= c.a
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest_cuts
QUALIFY rank <= 2000
