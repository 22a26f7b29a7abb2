"""Simple DuckDB SQL reference implementations of selected corpus jobs."""

WITHOUT_REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
),
judged AS (
    SELECT *, bool_or(is_repeated) OVER behind AS is_removed
    FROM repeats
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAREST_BY_SIGNS = """
WITH signs AS (
    SELECT vec_id, [x > 0 FOR x IN embedding] AS bits
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF x IS NULL OR isnan(x)]) = 0
),
pairs AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbor_id,
        len([pair FOR pair IN list_zip(q.bits, r.bits) IF pair[1] != pair[2]]) AS distance
    FROM signs q JOIN signs r ON q.vec_id != r.vec_id AND len(q.bits) = len(r.bits)
    WHERE q.vec_id % 50 = 0
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INTEGER AS rank
FROM pairs
QUALIFY rank <= 10
"""
