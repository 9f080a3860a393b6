"""Small test corpora. All texts, names and secrets in this directory are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from tests.support.frames import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row found fingerprint size rows block count score label spans term copies outcome".split()
# Null and empty texts, special characters, a null ID, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "Éa b \x00 \x1c İ 😀 ß"),
    (None, "a row without an id"),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9005, "another text under that id"),
    (-7, "x"),
]

_SYLLABLES = "ka lo mi ra ten su vo ne dor il an pe chu bé".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate random sentences in a synthetic language, ``words`` words in total."""
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    for position in range(0, words, 9):
        tokens[position] = tokens[position].capitalize()
        tokens[position - 1] += "."
    return " ".join(tokens)


def make_documents_df(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
