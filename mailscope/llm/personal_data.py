"""Mask personal data (PII) and the terms that could disclose it.

The protected entities are the identifiers found in the corpus. Following Sánchez and Batet
(2016), the disclosure score of a term for an entity is

    PMI(entity, term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity),

which is 0 for an unrelated term and 1 for one that only occurs with the entity. Probabilities are
estimated from document frequencies. A term above the threshold is masked wherever it occurs. It is
generalised to its prefix if the prefix itself is below the threshold, and redacted otherwise.

A term and an entity co-occur if they appear anywhere in the same text. Pairs whose frequencies
alone rule out the threshold are pruned, and texts with many remaining pairs are salted across tasks.

Terms are runs of letters and digits, compared in lower case. Only native Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from mailscope.functions.arrays import prevent_inlining
from mailscope.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    make_labelled_span,
)
from mailscope.llm.spans import blank_spans, find_all, let, replace_spans
from mailscope.llm.tables import (
    broadcast_if_small,
    bloom_prefilter,
    store,
    text_or_empty,
)
from mailscope.operators.skew import salted_join

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Ensures that a score exactly at the threshold still qualifies despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to protect and the thresholds for masking related terms.

    Attributes:
        identifiers: the types of protected entities.
        max_disclosure: a term is masked if its disclosure score for any entity is at least this.
        min_support: the minimum number of distinct texts in which that term and entity co-occur.
        kept_chars: the prefix length that a generalised term keeps.
    """

    identifiers: Sequence[IdentifierType] = IDENTIFIER_TYPES
    max_disclosure: float = 0.95
    min_support: int = 3
    kept_chars: int = 3


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` of personal data.

    A span has a ``start``, an ``end``, a ``kind``, the ``entity`` or term, and its ``replacement``.
    Spans are ordered by kind (in policy order, with terms last), then by start. Identifiers of
    different kinds may overlap; terms never overlap other spans.

    A null text has no spans. The output has one row per input row, including duplicates, so empty
    input gives empty output. Other columns are ignored, regardless of their names.
    """
    spans_df = _with_spans(documents.select("doc_id", "text"), policy)
    return spans_df.select(col("row.doc_id").cast("long").alias("doc_id"), "spans")


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Mask every span of personal data. Rows without spans, including null texts, are unchanged.

    If ``length_column`` is present, it is updated with the new length of each modified text.
    """
    masked_text = prevent_inlining(replace_spans(col("row.text"), col("spans")))
    row = col("row").withField("text", col("text"))
    if length_column in documents.columns:
        length = F.length("text").cast(documents.schema[length_column].dataType)
        has_spans = size("spans") > 0
        row = row.withField(
            length_column, when(has_spans, length).otherwise(row[length_column])
        )
    masked_df = _with_spans(documents, policy).withColumn("text", masked_text)
    return masked_df.select(row.alias("row")).select("row.*")


def find_disclosing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``term`` to mask, with its maximum ``disclosure`` and its ``replacement``."""
    texts_df = documents.select(_content_hash(), text_or_empty())
    corpus_size = documents.count()
    entity_texts_df = _holders(texts_df, policy)
    postings_df = _find_candidate_postings(
        texts_df, entity_texts_df, corpus_size, policy
    )
    pairs_df = _count_cooccurrences(postings_df, entity_texts_df, corpus_size, policy)
    disclosures_df = store(
        _filter_above_threshold(pairs_df, corpus_size, policy), "disclosures"
    )
    return store(_with_replacements(disclosures_df, policy), "revealing")


def _with_spans(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    disclosing_terms_df = find_disclosing_terms(documents, policy)
    postings_df = _build_postings(
        documents.select(_content_hash(), text_or_empty()), policy
    )
    hits_df = bloom_prefilter(postings_df, disclosing_terms_df, "term").join(
        disclosing_terms_df, "term"
    )
    per_text_df = hits_df.groupBy("content").agg(
        map_from_entries(collect_set(struct("term", "replacement"))).alias("masks")
    )
    masks_df = broadcast_if_small(
        store(per_text_df, "masks"), 4 * octet_length(to_json("masks"))
    )
    rows_df = documents.select(struct("*").alias("row"), _content_hash()).join(
        masks_df, "content", "left"
    )
    text = coalesce("row.text", lit(""))

    def to_span(match: Column) -> Column:
        term = lower(match["value"])
        return make_labelled_span(match, TERM_KIND, term, try_element_at("masks", term))

    def append_term_spans(identifier_spans: Column) -> Column:
        term_spans = transform(
            find_all(blank_spans(text, identifier_spans), _TERM_PATTERN), to_span
        )
        masked_spans = F.filter(
            term_spans, lambda span: span["replacement"].isNotNull()
        )
        return when(col("masks").isNull(), identifier_spans).otherwise(
            concat(identifier_spans, masked_spans)
        )

    spans = let(_find_identifier_spans(text, policy), append_term_spans)
    return rows_df.select("row", prevent_inlining(spans).alias("spans"))


def _holders(texts_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each distinct text's ``entities`` that meet ``min_support``, and its count as ``rows``.

    Texts without such entities are omitted.
    """
    entity_keys = transform(
        _find_identifier_spans(col("text"), policy),
        lambda span: concat_ws(":", span["kind"], span["entity"]),
    )
    exploded_df = texts_df.select(
        "content", explode(array_distinct(entity_keys)).alias("entity")
    )
    mentions_df = store(
        exploded_df.groupBy("content", "entity").agg(count("*").alias("rows")),
        "mentions",
    )
    entity_counts_df = mentions_df.groupBy("entity").agg(
        count("*").alias("with_entity")
    )
    frequent_entities_df = store(
        entity_counts_df.filter(col("with_entity") >= policy.min_support), "entities"
    )
    frequent_mentions_df = salted_join(
        mentions_df,
        frequent_entities_df,
        ["entity"],
        load="with_entity",
        spread_by="content",
    )
    entities = collect_list(struct("entity", "with_entity")).alias("entities")
    return store(
        frequent_mentions_df.groupBy("content", "rows").agg(entities), "holders"
    )


def _build_postings(texts_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, including generalised forms."""
    forms_df = texts_df.withColumn("forms", _extract_term_forms(col("text"), policy))
    return forms_df.withColumn("term", explode_outer("forms")).drop("text", "forms")


def _find_candidate_postings(
    texts_df: DataFrame,
    entity_texts_df: DataFrame,
    corpus_size: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return postings from texts with entities, for terms that could disclose a ``min_support`` entity.

    ``with_term`` counts all rows containing the term, and ``with_any`` the distinct texts that also
    contain an entity. ``fewest`` is ``with_term`` after deduplicating the texts with entities.
    """
    distinct_df = bloom_prefilter(texts_df, entity_texts_df, "content").dropDuplicates(
        ["content"]
    )
    matched_df = distinct_df.join(entity_texts_df.select("content", "rows"), "content")
    postings_df = store(_build_postings(matched_df, policy), "postings")
    term_counts_df = postings_df.groupBy("term").agg(
        count("*").alias("with_any"), F.sum(col("rows") - 1).alias("copies")
    )
    frequent_terms_df = store(
        term_counts_df.filter(col("with_any") >= policy.min_support), "terms"
    )
    candidate_terms_df = (
        bloom_prefilter(_build_postings(texts_df, policy), frequent_terms_df, "term")
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .join(frequent_terms_df, "term")
        .withColumn("fewest", col("with_term") - col("copies"))
        .filter(
            _can_reach_threshold(
                col("with_any"), lit(policy.min_support), corpus_size, policy
            )
        )
    )
    candidate_terms_df = store(candidate_terms_df.drop("copies"), "terms")
    prefiltered_df = bloom_prefilter(postings_df, candidate_terms_df, "term")
    candidate_postings_df = salted_join(
        prefiltered_df,
        candidate_terms_df,
        ["term"],
        load="with_any",
        spread_by="content",
    )
    return store(candidate_postings_df, "postings")


def _count_cooccurrences(
    postings_df: DataFrame,
    entity_texts_df: DataFrame,
    corpus_size: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Count the distinct texts (``together``) and duplicates (``copies``) per entity-term pair."""
    posting_counts_df = entity_texts_df.join(
        postings_df.groupBy("content").count(), "content"
    )
    pair_count = (col("count") * size("entities")).alias("pairs")
    per_text_df = store(
        posting_counts_df.select("content", "entities", pair_count), "holders"
    )
    max_cooccurrences = least("with_entity", "with_any")
    return (
        salted_join(
            postings_df, per_text_df, ["content"], load="pairs", spread_by="term"
        )
        .select("*", inline("entities"))
        .filter(
            _can_reach_threshold(
                max_cooccurrences, col("with_entity"), corpus_size, policy
            )
        )
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(count("*").alias("together"), F.sum(col("rows") - 1).alias("copies"))
        .filter(col("together") >= policy.min_support)
    )


def _disclosure_score(
    posterior: Column, entity_support: Column, corpus_size: int
) -> Column:
    prior = greatest(entity_support, lit(1)) / max(corpus_size, 1)
    return try_divide(log(posterior / prior), -log(prior))


def _can_reach_threshold(
    max_cooccurrences: Column,
    entity_support: Column,
    corpus_size: int,
    policy: RedactionPolicy,
) -> Column:
    """Check whether a term could reach the threshold given at most ``max_cooccurrences`` shared texts.

    Disclosure increases with the posterior and decreases with the prior, so this is an upper bound.
    """
    upper_bound = _disclosure_score(
        max_cooccurrences / col("fewest"), entity_support, corpus_size
    )
    return upper_bound >= policy.max_disclosure - 2 * _ROUNDING_TOLERANCE


def _filter_above_threshold(
    pairs_df: DataFrame, corpus_size: int, policy: RedactionPolicy
) -> DataFrame:
    """Return the terms and generalisations whose disclosure score reaches the threshold.

    Duplicates of a text containing the entity count once. An entity present in every document has
    no information content, so nothing can disclose it.
    """
    posterior = col("together") / (col("with_term") - col("copies"))
    disclosure = _disclosure_score(posterior, col("with_entity"), corpus_size)
    return (
        pairs_df.filter(disclosure >= policy.max_disclosure - _ROUNDING_TOLERANCE)
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )


def _with_replacements(disclosures_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    is_generalised = col("term").endswith("*")
    unsafe_prefixes_df = disclosures_df.filter(is_generalised).select(
        col("term").alias("unsafe")
    )
    terms_df = disclosures_df.filter(~is_generalised).withColumn(
        "general", _generalise_term(col("term"), policy)
    )
    can_generalise = col("unsafe").isNull() & (F.length("term") > policy.kept_chars)
    return terms_df.join(
        unsafe_prefixes_df, col("general") == col("unsafe"), "left"
    ).select(
        "term",
        "disclosure",
        when(can_generalise, col("general"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement"),
    )


def _content_hash() -> Column:
    return xxhash64(text_or_empty()).alias("content")


def _find_identifier_spans(text: Column, policy: RedactionPolicy) -> Column:
    return concat(*(identifier.spans(text) for identifier in policy.identifiers))


def _generalise_term(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.kept_chars), lit("*"))


def _extract_term_forms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms of a text and their distinct generalisations."""

    def add_generalisations(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: _generalise_term(term, policy))
        )

    return let(
        regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0), add_generalisations
    )
