"""Score texts for toxicity with gradient-boosted trees and isotonic calibration.

Lexicons are learned from the labelled sample, so the model supports any language the labels cover.
To avoid target leakage, the sample is split into folds. Each text's features come from out-of-fold
lexicons and its calibration margin from out-of-fold trees, so both behave as on unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, desc, lit, pmod, xxhash64

from mailscope.llm.batches import map_texts, make_text_udf, to_utf8_bytes
from mailscope.llm.boosting import BoostedTrees
from mailscope.llm.folds import sample_labelled_documents
from mailscope.llm.learning import IsotonicCalibration
from mailscope.llm.segments import concat_ranges, sizes_to_segment_ids, find_run_offsets
from mailscope.llm.toxic_features import (
    TERM_BYTES,
    Lexicon,
    unique_row_value_pairs,
    extract_normalised_words,
    extract_toxicity_features,
)

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 64 << 20
MAX_LEXICON_TERMS = 100_000

_FOLDS = 5
# Minimum toxic document frequency, and minimum odds ratio against the sample, for a lexicon term.
_MIN_TOXIC_TEXTS = 2
_MIN_TERM_ODDS_RATIO = 6.0
# Additive smoothing for both sides of the odds ratio, so rare terms weigh less than frequent ones.
_PRIOR_PSEUDO_COUNT = 0.25
# A term is kept only if it ranks in the top N by weight in at least one toxic text.
_TERMS_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature ``lexicons``, boosted ``trees`` and probability ``calibration``."""

    lexicons: list[Lexicon]
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        return self.calibration(
            self.trees.margins(extract_toxicity_features(self.lexicons, texts))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel | None:
    """Fit a model on a size-limited sample from ``sample_labelled_documents``.

    Returns None if there are no labelled documents.
    """
    sample = sample_labelled_documents(documents, labels, label, max_rows, max_bytes)
    # Assign duplicate texts to the same fold, or their rare words would leak across folds.
    sample = sample.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
    sample_counts = np.zeros((2, _FOLDS))
    for label_value, fold, count in sample.groupBy("label", "fold").count().collect():
        sample_counts[label_value, fold] = count
    if not sample_counts.any():
        return None

    *out_of_fold_lexicons, lexicons = _fit_lexicons(sample, sample_counts)
    fold_dfs = (
        sample.filter(col("fold") == fold).select(
            "rank", "label", "fold", _features_column(fold_lexicons)
        )
        for fold, fold_lexicons in enumerate(out_of_fold_lexicons)
    )
    training_data = reduce(DataFrame.union, fold_dfs).toArrow().sort_by("rank")
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(training_data), -1)
    )
    targets = training_data["label"].to_numpy()
    folds = training_data["fold"].to_numpy()

    models, margins = [], np.zeros(len(training_data))
    for fold in np.unique(folds):
        train_mask = (folds != fold) | (folds == fold).all()
        models.append(BoostedTrees.fit(features[train_mask], targets[train_mask]))
        margins[folds == fold] = models[-1].margins(features[folds == fold])
    calibration = IsotonicCalibration.fit(margins, targets)
    return ToxicityModel(lexicons, BoostedTrees.mean_of(models), calibration)


def toxicity(model: ToxicityModel | None, text: Column | str) -> Column:
    """Return the probability that a text is toxic, or 0 if ``model`` is None.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    scored as empty text, whose features are all 0.
    """
    return lit(0.0) if model is None else make_text_udf(model.chances, "double")(text)


def _features_column(lexicons: list[Lexicon]) -> Column:
    features_udf = make_text_udf(
        lambda texts: list(extract_toxicity_features(lexicons, texts)), "array<double>"
    )
    return features_udf("text").alias("features")


def _select_candidate_terms(sample: DataFrame, sample_counts: np.ndarray) -> pa.Table:
    """Return terms overrepresented in toxic texts, with document frequencies by label and fold."""
    cell_counts = [count_if(col("cell") == cell) for cell in range(sample_counts.size)]
    term_counts = (
        map_texts(sample, _distinct_terms, "kind bigint, term bigint, cell bigint")
        .groupBy("kind", "term")
        .agg(
            array(*cell_counts).alias("cells"),
            sum(cell_counts[:_FOLDS]).alias("clean"),
            sum(cell_counts[_FOLDS:]).alias("toxic"),
        )
    )
    total_clean, total_toxic = sample_counts.sum(axis=1).tolist()
    is_overrepresented = col("toxic") * total_clean > 2 * col("clean") * total_toxic
    candidates = term_counts.filter(
        is_overrepresented & (col("toxic") >= _MIN_TOXIC_TEXTS)
    )
    return (
        candidates.orderBy(desc("toxic"), "kind", "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )


def _fit_lexicons(sample: DataFrame, sample_counts: np.ndarray) -> list[list[Lexicon]]:
    """Return the out-of-fold lexicons for each fold, followed by those for the full sample."""
    candidates = _select_candidate_terms(sample, sample_counts)
    kinds = candidates["kind"].to_numpy()
    terms = candidates["term"].to_numpy().astype(np.uint64)
    term_counts = (
        candidates["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, *sample_counts.shape)
    )

    def build_lexicon(held_out_fold: int, kind: int) -> Lexicon:
        train_mask = np.arange(_FOLDS) != held_out_fold
        train_counts = term_counts[kinds == kind][..., train_mask].sum(axis=2)
        return _build_weighted_lexicon(
            terms[kinds == kind],
            *train_counts.T,
            *sample_counts[:, train_mask].sum(axis=1),
        )

    drafts = [
        [build_lexicon(fold, kind) for kind in range(len(TERM_BYTES))]
        for fold in range(_FOLDS + 1)
    ]
    return _prune_redundant_terms(sample.filter(col("label") == 1), drafts)


def _distinct_terms(chunk: pa.RecordBatch) -> tuple:
    """Return one row per text and distinct term. ``cell`` encodes the text's label and fold."""
    words, _ = extract_normalised_words(to_utf8_bytes(chunk["text"]))
    cell_ids = chunk["label"].to_numpy() * _FOLDS + chunk["fold"].to_numpy()
    columns = []
    for kind, prefix_bytes in enumerate(TERM_BYTES):
        rows, terms = unique_row_value_pairs(
            sizes_to_segment_ids(words.counts), words.hashes(prefix_bytes)
        )
        columns.append([np.full(len(rows), kind), terms.view(np.int64), cell_ids[rows]])
    return tuple(np.concatenate(columns, axis=1))


def _build_weighted_lexicon(
    terms: np.ndarray,
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    total_clean: float,
    total_toxic: float,
) -> Lexicon:
    prior_odds = (total_toxic + 1) / (total_clean + 1)
    odds_ratios = (toxic_counts + _PRIOR_PSEUDO_COUNT) / (
        clean_counts * prior_odds + _PRIOR_PSEUDO_COUNT
    )
    selected = np.flatnonzero(
        (toxic_counts >= _MIN_TOXIC_TEXTS) & (odds_ratios >= _MIN_TERM_ODDS_RATIO)
    )
    selected = selected[np.argsort(terms[selected])]
    return Lexicon(terms[selected], np.log(odds_ratios[selected]))


def _prune_redundant_terms(
    toxic_sample: DataFrame, drafts: list[list[Lexicon]]
) -> list[list[Lexicon]]:
    """Drop terms that only co-occur with higher-weighted ones, such as those from near-duplicates."""
    votes = map_texts(
        toxic_sample,
        partial(_count_term_votes, drafts),
        "draft long, kind long, entry long",
    )
    draft_ids, kinds, term_indices = (
        column.to_numpy() for column in votes.distinct().toArrow().columns
    )

    def prune_lexicon(draft_id: int, kind: int, lexicon: Lexicon) -> Lexicon:
        selected = np.sort(term_indices[(draft_ids == draft_id) & (kinds == kind)])
        return Lexicon(lexicon.terms[selected], lexicon.weights[selected])

    return [
        [prune_lexicon(draft_id, *item) for item in enumerate(draft)]
        for draft_id, draft in enumerate(drafts)
    ]


def _count_term_votes(drafts: list[list[Lexicon]], chunk: pa.RecordBatch) -> tuple:
    words, _ = extract_normalised_words(to_utf8_bytes(chunk["text"]))
    folds, columns = chunk["fold"].to_numpy(), []
    for kind, prefix_bytes in enumerate(TERM_BYTES):
        hashes = words.hashes(prefix_bytes)
        for draft_id, lexicons in enumerate(drafts):
            hits, term_indices = lexicons[kind].find(hashes)
            rows, term_indices = unique_row_value_pairs(
                words.text_of(hits), term_indices
            )
            order = np.lexsort((-lexicons[kind].weights[term_indices], rows))
            ranks = concat_ranges(0, np.diff(find_run_offsets(rows[order])))
            top_terms = term_indices[order][
                (ranks < _TERMS_PER_TEXT) & (folds[rows[order]] != draft_id)
            ]
            columns.append(
                [
                    np.full(len(top_terms), draft_id),
                    np.full(len(top_terms), kind),
                    top_terms,
                ]
            )
    return tuple(np.concatenate(columns, axis=1))
