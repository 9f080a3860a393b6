"""DuckDB SQL equivalent of the text cleaning in ``mailscope.plans.mail``."""

CLEANED_DOCUMENTS = r"""
WITH pieces AS (
    SELECT doc_id, list_transform(
        regexp_split_to_array(coalesce(text, ''), '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]|  '),
        lambda piece: regexp_replace(piece, '^[\pZ\t\x1f]+|[\pZ\t\x1f]+$', '', 'g')) AS pieces
    FROM documents),
flat AS (
    SELECT doc_id,
        coalesce(array_to_string(list_filter(pieces, lambda p: p <> ''), ' '), '') AS flat_text
    FROM pieces),
blanked AS (
    SELECT *, regexp_replace(flat_text, '[\t!-\-/:-?\[-`{-~]', ' ', 'g') AS text FROM flat)
SELECT doc_id, flat_text,
    regexp_replace(replace(replace(text, '  ', ' '), '  ', ' '), '[^\x00-\x7f]', '', 'g')
        AS clean_text
FROM blanked
"""
