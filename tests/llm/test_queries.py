"""Test the operators against the stored tables using their production settings."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailscope.llm import queries, queries_sql
from tests.llm import test_personal_data, test_secrets, test_simhash
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.CONTAMINATION_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, tables_dir, query, sql):
    assert_matches_sql(query(spark, tables_dir), sql, tables_dir)


def build_span_report(tables_dir, find_spans, kinds):
    for doc_id, text, *_ in read_table_rows(tables_dir, "documents"):
        spans = find_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in kinds)
        yield doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "definition"),
    [(queries.personal_data, test_personal_data), (queries.secret_scan, test_secrets)],
)
def test_span_reports_match_brute_force_with_few_false_positives(
    spark, tables_dir, query, definition
):
    rows = collect_rows(query(spark, tables_dir))
    kinds = [rule[0] for rule in definition.RULES]
    assert_rows(
        [row[:-1] for row in rows],
        build_span_report(tables_dir, definition.brute_force, kinds),
    )
    assert np.mean([row[-1] == "" for row in rows if not any(row[1:-2])]) >= 0.99


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, tables_dir):
    expected = [
        (doc_id, f"{test_simhash.brute_force_fingerprint(text) % 2**64:016x}")
        for doc_id, text, *_ in read_table_rows(tables_dir, "documents")
    ]
    assert_rows(
        queries.simhash_classes(spark, tables_dir).drop("component_id"), expected
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "min_recall"),
    [
        (queries.toxicity_scores, "toxic", (3, 1), 0.75),
        (queries.quality_scores, "quality", (4, 2), 0.95),
    ],
)
def test_held_out_recall_without_label_leakage(
    spark, themed_dir, tmp_path, query, label, fold, min_recall
):
    labels = pq.read_table(f"{themed_dir}/labels.parquet", columns=["doc_id", label])
    true_labels = dict(collect_rows(labels))
    held_out_ids = {
        n for n in true_labels if zlib.crc32(str(n).encode()) % fold[0] == fold[1]
    }
    corrupted_labels = [
        1 - value if n in held_out_ids else value for n, value in true_labels.items()
    ]
    pq.write_table(
        labels.set_column(1, label, pa.array(corrupted_labels)),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{themed_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )

    scored_rows = query(spark, str(tmp_path)).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    assert {
        row.doc_id for row in scored_rows if row.held_out
    } & true_labels.keys() == held_out_ids
    for value, required_recall in (0, 0.95), (1, min_recall):
        class_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert (
            np.mean([row.predicted == value for row in class_rows]) >= required_recall
        )
