"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(bare) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

EXACT_TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           CAST(list_inner_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

HARD_NEGATIVE_MINING = """
WITH vectors AS (
    SELECT vec_id, label,
           list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
           CAST(list_inner_product(anchor.vector, other.vector) AS BIGINT) AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scores
    WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id, CAST(row_number() OVER best_first AS INT) AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
WINDOW best_first AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

SPELLING_VARIANT_GROUPING = r"""
WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
), words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           count(*) AS n
    FROM runs
    WHERE length(run) >= 5
    GROUP BY word
    HAVING n >= 3
), gaps AS (
    SELECT word, gap, word[:gap - 1] || word[gap + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS gap FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (gap, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
), near AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
           max(n) AS best_n
    FROM pairs JOIN words ON other = words.word
    GROUP BY pairs.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)
), roots AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
"""
