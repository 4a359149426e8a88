"""Brute-force DuckDB SQL implementations of two corpus queries, intended for small tables."""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
        FROM vectors q JOIN vectors d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [concat_ws(' ', w[1], w[2], w[3])
             FOR w IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]]
        ) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ), overlapping AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT one, other FROM overlapping
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id)
    GROUP BY doc_id, n
"""
