WITH rules(rule, kind, pattern, min_length, value_after) AS (VALUES
    (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?[A-Za-z0-9+/_.=-]+',
        8, '^[^:=]*[:=] *["'']?'),
    (2, 'access', 'AKIA[A-Z0-9]+', 16, '^'),
    (3, 'hex', '[0-9a-f]+', 32, '^'),
    (4, 'private_key', '-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*'
        || '(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?', 1, '^'),
    (5, 'web_token', 'eyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}', 1, '^'),
    (6, 'bearer', 'Bearer [\w.~+/-]{20,}=*', 1, '^'),
    (7, 'url_password', '://[^\s/:@]{1,100}:[^\s/@]{3,100}@', 1, '^'),
    (8, 'github', 'gh[opsru]_[A-Za-z0-9]{36,}', 1, '^'),
    (9, 'slack', 'xox[abprs]-[A-Za-z0-9-]{10,}', 1, '^'),
    (10, 'google', 'AIza[\w-]{35}', 1, '^'),
    (11, 'stripe', '[rs]k_live_[A-Za-z0-9]{16,}', 1, '^')
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents),
searched AS (
    SELECT row_no, rule, kind, min_length, value_after,
        regexp_extract_all(text, pattern) AS found, regexp_split_to_array(text, pattern) AS gaps
    FROM numbered, rules
),
matches AS (
    SELECT row_no, rule, kind, min_length, value_after, unnest(found) AS matched,
        unnest(gaps[:len(found)]) AS gap, generate_subscripts(found, 1) AS number
    FROM searched
),
placed AS (
    SELECT *,
        sum(length(gap) + length(matched)) OVER (PARTITION BY row_no, rule ORDER BY number) AS stop
    FROM matches
),
secrets AS (
    SELECT row_no, rule, kind, stop - length(matched) AS start,
        concat_ws(':', kind, start, stop) AS span
    FROM placed
    WHERE CASE WHEN length(matched) >= min_length
        THEN length(regexp_replace(matched, value_after, '')) >= min_length END
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(span, ',' ORDER BY start, rule) FILTER (rule <= 3), ''))
        AS base_sha256,
    coalesce(string_agg(span, ',' ORDER BY start, rule), '') AS spans
FROM numbered LEFT JOIN secrets USING (row_no)
GROUP BY row_no, doc_id
