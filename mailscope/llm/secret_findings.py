"""Generate weakly labelled training data for a secret scanner from an unlabelled corpus.

Candidates matched by a rule are labelled as secrets, and those resembling words or numbers as
benign. The rest are left unlabelled for the model to classify. These labels alone would only teach
the model the rules, so the sample is augmented: random keys in other formats and hard negatives
(benign strings that look like keys) are inserted into the contexts of sampled findings.
"""

from __future__ import annotations

import random
import re
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit, xxhash64

from mailscope.arguments import validate_int_at_least
from mailscope.llm.batches import map_texts, to_utf8_bytes
from mailscope.llm.secret_rules import find_matches_and_candidates
from mailscope.llm.tables import store

FINDINGS_SCHEMA = "before string, value string, after string, label int"
# Longer findings are excluded from training to bound the sample's byte size, but are still scanned.
MAX_FINDING_CHARS = 1024

# This pattern splits random keys into short subwords, and names or numbers into long ones.
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_MIN_READABLE_SUBWORD_CHARS = 5

_BASE62 = string.ascii_letters + string.digits
_ALPHABETS = (
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
    "0123456789abcdef",
)
# Publicly documented prefixes of access tokens.
_KEY_PREFIXES = (
    "ghp_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "ASIA",
    "eyJ",
    "npm_",
    "hf_",
)
_SECRET_LEFT_CONTEXTS = (
    "Bearer ",
    "key: ",
    'auth = "',
    "credentials: '",
    "private_key = ",
    "pwd = ",
)
_BENIGN_LEFT_CONTEXTS = (
    "id: ",
    'name = "',
    "path: '",
    "version = ",
    "see https:",
    "import ",
    "date: ",
)
_PLACEHOLDERS = (
    "x" * 24,
    "0" * 16,
    "-" * 30,
    "=" * 20,
    "YOUR_KEY_GOES_HERE",
    "changeme-changeme",
)
_NAME_PARTS = """
    get set user account service request handler config index main data report public build test
    international responsibility default manager value list server client example library image
""".split()


def bootstrap_findings(
    documents: DataFrame,
    max_per_label: int = 4000,
    augmented: int = 10_000,
    seed: int = 0,
    max_chars: int = MAX_FINDING_CHARS,
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct findings per label and add ``augmented`` synthetic ones.

    Returns ``before``, ``value``, ``after`` and ``label`` (1 for a secret). Only findings whose
    three strings total at most ``max_chars`` characters are sampled.
    """
    labelled_df = map_texts(documents.select("text"), _label_by_rule, FINDINGS_SCHEMA)
    findings_df = store(
        filter_short_findings(labelled_df, max_chars).distinct(), "found"
    )
    shuffled_df = findings_df.orderBy(
        xxhash64(lit(seed), *findings_df.columns), *findings_df.columns
    )
    label_samples = (
        shuffled_df.filter(col("label") == label).limit(max_per_label)
        for label in (0, 1)
    )
    sampled_rows = [row for df in label_samples for row in df.collect()]

    rng = random.Random(seed)
    contexts = [
        ("", ""),
        *((before, after) for before, _, after, label in sampled_rows if label == 0),
    ]
    synthetic_rows = [
        _augment_finding(rng, *rng.choice(contexts), i % 2) for i in range(augmented)
    ]
    columns = dict(zip(findings_df.columns, zip(*sampled_rows, *synthetic_rows)))
    return documents.sparkSession.createDataFrame(pa.table(columns), FINDINGS_SCHEMA)


def filter_short_findings(findings: DataFrame, max_chars: int) -> DataFrame:
    """Keep findings of at most ``max_chars`` characters, including their context."""
    validate_int_at_least("max_chars", max_chars, minimum=1)
    return findings.filter(length(concat("before", "value", "after")) <= max_chars)


def _label_by_rule(chunk: pa.RecordBatch) -> tuple:
    findings = [
        (*candidate.in_context, int(candidate.matched))
        for text in to_utf8_bytes(chunk["text"])
        for candidate in find_matches_and_candidates(text.decode(errors="replace"))[1]
        if candidate.matched or _is_readable(candidate.in_context[1])
    ]
    return tuple(zip(*findings)) or ([], [], [], [])


def _is_readable(value: str) -> bool:
    return len(value) >= _MIN_READABLE_SUBWORD_CHARS * len(
        _SUBWORD_PATTERN.findall(value)
    )


def _augment_finding(rng: random.Random, before: str, after: str, label: int) -> tuple:
    if rng.random() < 0.3:
        before, after = (
            f" {' '.join(rng.choices(_NAME_PARTS, k=4))} " for _ in range(2)
        )
    if rng.random() < 0.4:
        left_context = rng.choice(
            _SECRET_LEFT_CONTEXTS
            if (rng.random() < 0.8) == label
            else _BENIGN_LEFT_CONTEXTS
        )
        before = before + left_context
        after = left_context[-1].strip(": ") + after
    return (
        before,
        _generate_random_key(rng) if label else _generate_hard_negative(rng),
        after,
        label,
    )


def _generate_random_key(rng: random.Random) -> str:
    prefix = rng.choice(_KEY_PREFIXES) if rng.random() < 0.3 else ""
    return prefix + "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.randint(16, 64)))


def _generate_hard_negative(rng: random.Random) -> str:
    words = rng.choices(_NAME_PARTS, k=rng.randint(2, 6))
    randint = rng.randint
    pseudoword = "".join(
        rng.choices(string.ascii_lowercase + "aeiou" * 3, k=randint(16, 30))
    )
    negatives = (
        rng.choice("_-./").join(words),
        "_".join(words).upper(),
        words[0]
        + "".join(map(str.title, words[1:]))
        + rng.choice(("", str(randint(1, 64)))),
        f"//{words[0]}.example.org/{randint(1990, 2030)}/{'/'.join(words[1:])}.html",
        f"{words[0]}-{randint(0, 20)}.{randint(0, 40)}.{randint(0, 200)}-{words[1]}",
        f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 235959):06}Z",
        rng.choice((str.lower, str.upper, str.title))(pseudoword),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        str(rng.getrandbits(randint(30, 80))),
        rng.choice(_PLACEHOLDERS),
    )
    return rng.choice(negatives)
