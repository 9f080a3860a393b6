"""DuckDB SQL equivalents of the ``mailscope.llm.queries`` queries that do not require a model."""

_ALPHANUMERIC_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)])
        AS phrase
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (size, phrase))
SELECT doc_id, len(words) AS n_words,
    count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[n : n + 12], ' ') FOR n IN range(1, len(words) - 11)])
            AS phrase
    FROM texts),
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS position FROM later),
kept AS (
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM texts)
    ANTI JOIN removed USING (doc_id, position))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""
