"""Detect credentials in text using regex rules and a character-level CNN that scores candidates."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from mailscope.arguments import validate_int_at_least, validate_fraction
from mailscope.llm.batches import make_text_udf
from mailscope.llm.convolution import CharacterCNN
from mailscope.llm.learning import PlattCalibration
from mailscope.llm.secret_findings import MAX_FINDING_CHARS, filter_short_findings
from mailscope.llm.secret_rules import RULE_KINDS, find_matches_and_candidates
from mailscope.llm.segments import merge_ranges
from mailscope.llm.tables import select_id_and_text

MODEL_KIND = "model"
MAX_FINDINGS = 20_000
SECRET_PLACEHOLDER = "[SECRET]"

_KINDS = (*RULE_KINDS, MODEL_KIND)
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, probability: double>>"
# Every nth finding of each label is held out for calibration and threshold selection.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class SecretScanner:
    """A trained ``network`` with its probability ``calibration`` and decision ``threshold``."""

    network: CharacterCNN
    calibration: PlattCalibration
    threshold: float

    def spans(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the secrets in each text as ``(start, end, kind, probability)`` tuples."""
        rule_results = [
            find_matches_and_candidates(text.decode(errors="replace")) for text in texts
        ]
        inputs = [
            candidate.in_context
            for _, candidates in rule_results
            for candidate in candidates
        ]
        probabilities = iter(self.calibration(self.network.logits(inputs)).tolist())
        spans_per_text = []
        for matches, candidates in rule_results:
            spans = [(*match, None) for match in matches]
            for candidate, probability in zip(candidates, probabilities):
                if probability >= self.threshold and not candidate.matched:
                    spans.append(
                        (candidate.start, candidate.end, MODEL_KIND, probability)
                    )
            spans_per_text.append(
                sorted(spans, key=lambda span: (span[0], _KINDS.index(span[2])))
            )
        return spans_per_text

    def redacted(self, texts: list[bytes]) -> list[str | None]:
        """Return each text with its secrets redacted, or None if it contains none."""
        return [
            _redact(text.decode(errors="replace"), spans) if spans else None
            for text, spans in zip(texts, self.spans(texts))
        ]


def fit_scanner(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = MAX_FINDINGS,
    max_chars: int = MAX_FINDING_CHARS,
) -> SecretScanner:
    """Train on up to ``max_findings`` distinct rows: ``before``, ``value``, ``after``, ``label``.

    Selects the highest threshold that achieves ``min_recall`` on the holdout set. Null strings are
    treated as empty, and findings that are unlabelled or longer than ``max_chars`` are ignored.
    Raises ``ValueError`` if either label has fewer than two findings; ``bootstrap_findings`` always
    provides enough.
    """
    validate_fraction("min_recall", min_recall)
    validate_int_at_least("max_findings", max_findings, minimum=4)
    text_cols = [
        coalesce(name, lit("")).alias(name) for name in ("before", "value", "after")
    ]
    labelled_df = findings.select(*text_cols, col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    sort_keys = xxhash64(*labelled_df.columns), *labelled_df.columns
    filtered_df = filter_short_findings(labelled_df, max_chars)
    rows = filtered_df.distinct().orderBy(*sort_keys).limit(max_findings).collect()
    labels = np.array([row.label for row in rows], np.int64)
    if np.bincount(labels, minlength=2).min() < 2:
        raise ValueError(
            "a scanner needs at least two secret and two harmless findings"
        )

    is_holdout = np.zeros(len(rows), bool)
    for label in 0, 1:
        is_holdout[np.flatnonzero(labels == label)[::_CALIBRATION_STRIDE]] = True
    inputs = [row[:3] for row in rows]
    train_inputs = list(compress(inputs, ~is_holdout))
    holdout_inputs = list(compress(inputs, is_holdout))
    network = CharacterCNN.fit(train_inputs, labels[~is_holdout])
    logits = network.logits(holdout_inputs)
    calibration = PlattCalibration.fit(logits, labels[is_holdout])
    positive_scores = np.sort(calibration(logits[labels[is_holdout] == 1]))
    threshold = float(positive_scores[-math.ceil(min_recall * len(positive_scores))])
    return SecretScanner(network, calibration, threshold)


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``, ordered by start and then by kind.

    A span has a ``start`` and an exclusive ``end`` in code points, and a ``kind``. Rule matches are
    always reported. The network adds spans of kind ``model``, which include a ``probability``.

    A null text has no spans. Returns one row per input row, including duplicates, so empty input
    gives empty output. Extra columns are ignored, regardless of name.
    """
    spans = make_text_udf(scanner.spans, _SPANS_SCHEMA)("text")
    return select_id_and_text(documents).select("doc_id", spans.alias("spans"))


def redact_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace detected secrets with a placeholder. Null texts and texts without any are unchanged."""
    redacted_text = make_text_udf(scanner.redacted, "string")("text")
    return documents.withColumn("text", coalesce(redacted_text, "text"))


def _redact(text: str, spans: list[tuple]) -> str:
    starts, ends = zip(*merge_ranges([span[:2] for span in spans]))
    return SECRET_PLACEHOLDER.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
