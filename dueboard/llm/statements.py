"""DuckDB reference SQL for the expected results of some ``queries`` over the corpus tables."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_WORDS_SQL = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), "
    r"'[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"


def _shingles_sql(table: str, key: str, words_sql: str, width: int) -> str:
    return f"""
    SELECT DISTINCT {key}, unnest([
        array_to_string(words[n:n + {width - 1}], ' ')
        FOR n IN range(1, greatest(len(words) - {width - 2}, 2))
    ]) AS shingle
    FROM (SELECT {key}, {words_sql} AS words FROM {table})
    WHERE len(words) > 0
    """


BENCHMARK_CONTAMINATION = f"""
WITH in_documents AS ({_shingles_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL, 5)}),
in_items AS ({_shingles_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS_SQL, 5)}),
sizes AS (SELECT item_id, count(*) AS item_shingles FROM in_items GROUP BY item_id)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
       count(*) / item_shingles AS containment
FROM in_documents JOIN in_items USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS ({_shingles_sql("documents", "doc_id", _WHITESPACE_WORDS_SQL, 4)}),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
), components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

# Covers every column of language_model_scores except the model's score. Requires a crc32 function.
WORD_COUNT_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WHITESPACE_WORDS_SQL}, ' end')) AS token FROM documents
), folds AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id)
    WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
