"""DuckDB SQL equivalents of the reports in ``mailscope.plans.terms``."""

from mailscope.plans.messages_sql import SENT_TIMES
from mailscope.plans.network_sql import MESSAGE_SENDERS
from mailscope.plans.ranks_sql import PLACED_CORRESPONDENTS

_BASE_CTES = """
WITH texts AS (SELECT msg_id, message FROM mail_messages WHERE message <> ''),
pieces AS (
    SELECT msg_id, generate_subscripts(parts, 1) AS position,
        lower(regexp_replace(unnest(parts), '[^A-Za-z]', '', 'g')) AS token
    FROM (SELECT msg_id, string_split(message, ' ') AS parts FROM texts)),
tokens AS (
    SELECT * FROM pieces ANTI JOIN stop_words ON token = lower(word) WHERE length(token) >= 3),
forms AS (SELECT DISTINCT token FROM tokens),
endings(ending, base) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
        ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT token, token AS lemma FROM forms
    UNION ALL SELECT token, lemma FROM forms JOIN noun_exceptions ON form = token
    UNION ALL SELECT token, left(token, -length(ending)) || base
    FROM forms JOIN endings ON ends_with(token, ending) ANTI JOIN noun_exceptions ON form = token),
best AS (
    SELECT token, first(lemma ORDER BY length(lemma), lemma <> token, lemma) AS lemma
    FROM candidates SEMI JOIN noun_lemmas USING (lemma) GROUP BY token),
lemmas AS (
    SELECT msg_id, position, coalesce(lemma, token) AS term
    FROM tokens LEFT JOIN best USING (token)),
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id, term,
        count(*) AS term_count, count(DISTINCT msg_id) AS doc_freq,
        ln(((SELECT count(*) FROM texts) + 1) / (count(DISTINCT msg_id) + 1)) AS idf
    FROM lemmas GROUP BY term QUALIFY term_id < 1000),
weights AS (
    SELECT msg_id, term_id, term, count(*) AS tf, count(*) * idf AS weight
    FROM lemmas JOIN vocabulary USING (term) GROUP BY msg_id, term_id, term, idf)
"""

MESSAGE_TOKENS = f"""{_BASE_CTES}
SELECT msg_id, coalesce(list(token ORDER BY position) FILTER (token IS NOT NULL), []) AS words
FROM texts LEFT JOIN tokens USING (msg_id) GROUP BY msg_id
"""

MESSAGE_LEMMAS = f"""{_BASE_CTES}
SELECT msg_id, coalesce(list(term ORDER BY position) FILTER (term IS NOT NULL), []) AS lemmas
FROM texts LEFT JOIN lemmas USING (msg_id) GROUP BY msg_id
"""

VOCABULARY = f"{_BASE_CTES} SELECT term_id, term, term_count FROM vocabulary"

TERM_IDF = f"{_BASE_CTES} SELECT term_id, term, doc_freq, idf FROM vocabulary"

TERM_COUNTS = f"""{_BASE_CTES}
SELECT msg_id,
    coalesce(list(term_id ORDER BY term_id) FILTER (tf > 0), []) AS term_ids,
    coalesce(list(tf ORDER BY term_id) FILTER (tf > 0), []) AS counts
FROM texts LEFT JOIN weights USING (msg_id) GROUP BY msg_id
"""

TF_IDF_WEIGHTS = f"{_BASE_CTES} SELECT * FROM weights"

MESSAGE_KEYWORDS = f"""{_BASE_CTES}
SELECT msg_id,
    (row_number() OVER (PARTITION BY msg_id ORDER BY round(weight, 6) DESC, term))::INT AS place,
    term, weight
FROM weights WHERE weight > 0 QUALIFY place <= 5
"""

TERM_TOP_MESSAGES = f"""{_BASE_CTES},
scores AS (
    SELECT term, msg_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY msg_id)) AS score
    FROM weights WHERE weight > 0)
SELECT term,
    (row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, msg_id))::INT AS place,
    msg_id, score
FROM scores QUALIFY place <= 10
"""

TERM_COOCCURRENCE = f"""{_BASE_CTES},
holders AS (SELECT msg_id, term, doc_freq FROM weights JOIN vocabulary USING (term)),
shared AS (
    SELECT a.term, b.term AS other_term, count(*) AS shared_messages,
        count(*) / (a.doc_freq + b.doc_freq - count(*)) AS overlap
    FROM holders a JOIN holders b ON a.msg_id = b.msg_id AND a.term <> b.term
    GROUP BY a.term, b.term, a.doc_freq, b.doc_freq)
SELECT term,
    (row_number() OVER (PARTITION BY term ORDER BY overlap DESC, other_term))::INT AS place,
    other_term, shared_messages, overlap
FROM shared QUALIFY place <= 10
"""

MONTHLY_DISTINCTIVE_TERMS = f"""{_BASE_CTES},
counts AS (
    SELECT sent_month, term, sum(tf)::BIGINT AS term_count
    FROM weights JOIN ({SENT_TIMES}) USING (msg_id) GROUP BY sent_month, term),
expectations AS (
    SELECT *, sum(term_count) OVER (PARTITION BY term)
        * sum(term_count) OVER (PARTITION BY sent_month) / sum(term_count) OVER () AS expected
    FROM counts),
scores AS (
    SELECT *, term_count * ln(term_count / expected) AS score
    FROM expectations WHERE term_count > expected)
SELECT sent_month,
    (row_number() OVER (PARTITION BY sent_month ORDER BY round(score, 6) DESC, term))::INT AS place,
    term, term_count, score
FROM scores QUALIFY place <= 10
"""

CENTRAL_SENDER_TERMS = f"""{_BASE_CTES},
sums AS (
    SELECT email, pagerank, term, sum(weight) AS weight
    FROM weights JOIN ({MESSAGE_SENDERS}) USING (msg_id)
    JOIN ({PLACED_CORRESPONDENTS}) ON email = src AND place <= 100
    GROUP BY email, pagerank, term)
SELECT email, pagerank,
    (row_number() OVER (PARTITION BY email ORDER BY round(weight, 6) DESC, term))::INT AS place,
    term, weight
FROM sums WHERE weight > 0 QUALIFY place <= 10
"""

_SEARCH_QUERIES = """
SELECT lemma AS msg_id, translate(lemma, '_-', '  ') AS message
FROM noun_lemmas WHERE regexp_matches(lemma, '[_-]')
"""

BEST_MATCHES = f"""{_BASE_CTES},
asked AS (
    WITH mail_messages AS ({_SEARCH_QUERIES})
    FROM ({_BASE_CTES} SELECT DISTINCT msg_id AS search_text, term FROM lemmas)),
postings AS (
    SELECT term, msg_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(*) FROM texts) AS n,
        sum(count(*)) OVER (PARTITION BY msg_id) / (SELECT count(*) FROM lemmas) AS share
    FROM lemmas GROUP BY term, msg_id),
matches AS (
    SELECT search_text, msg_id, count(*)::INT AS matched_terms,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * n * share)))
            AS score
    FROM asked JOIN postings USING (term) GROUP BY ALL)
SELECT search_text,
    (row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, msg_id))::INT
        AS place,
    msg_id, matched_terms, score
FROM matches QUALIFY place <= 10
"""
