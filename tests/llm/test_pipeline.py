from collections import Counter

import pytest

import corpus_pipeline
from mailscope.llm.tables import store
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import read_table_rows

SCHEMA = "doc_id bigint, text string, source string"


def test_pipeline_applies_every_stage(spark, tables_dir, monkeypatch):
    texts = {row[0]: row[1] for row in read_table_rows(tables_dir, "documents")}
    quality_texts = [
        texts[n] for n, quality, _ in read_table_rows(tables_dir, "labels") if quality
    ]
    # Reverse the word order to get text that is not already in the tables.
    unseen_texts = [
        " ".join(text.split()[::-1])
        for text in dict.fromkeys(quality_texts)
        if len(text) > 2000
    ]
    unseen_texts = [text for text in unseen_texts if not any(map(str.isdigit, text))]
    injected_docs = {
        1001: unseen_texts[0],
        1002: " ".join(f"{word.upper()}!!" for word in unseen_texts[1].split()),
        1003: unseen_texts[0].replace(" ", "\n"),
        1004: f"{unseen_texts[2]} {read_table_rows(tables_dir, 'benchmark')[0][1]}",
        1005: f"{unseen_texts[3]} made.up@mail.example",
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_docs.items()
    ]
    original_read = corpus_pipeline.read
    stage_outputs = {}

    def read_with_injected_docs(spark, folder, name):
        df = original_read(spark, folder, name)
        return df.union(spark.createDataFrame(rows)) if name == "documents" else df

    def store_and_capture(docs, name):
        return stage_outputs.setdefault(name, store(docs, name))

    monkeypatch.setattr(corpus_pipeline, "read", read_with_injected_docs)
    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    mixed_rows = corpus_pipeline.run(spark, tables_dir).collect()

    *docs_by_stage, _ = (
        {row.doc_id: row for row in df.collect()} for df in stage_outputs.values()
    )
    assert [
        sorted(injected_docs.keys() & stage_docs.keys()) for stage_docs in docs_by_stage
    ] == [
        [1001, 1003, 1004, 1005],
        [1001, 1004, 1005],
        [1001, 1005],
        [1001, 1005],
    ]
    redacted_docs = docs_by_stage[-1]
    expected_text = f"{unseen_texts[3]} [EMAIL]"
    assert tuple(redacted_docs[1001]) == rows[0]
    assert tuple(redacted_docs[1005]) == (
        1005,
        expected_text,
        "en",
        "src0",
        len(expected_text),
    )
    assert all(row[:-1] == tuple(redacted_docs[row.doc_id]) for row in mixed_rows)
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2
    word_counts = [
        sum(len(row.text.split()) for row in stage_rows)
        for stage_rows in (mixed_rows, redacted_docs.values())
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.1)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tables_dir, name, stage):
    edge_case_df = make_documents_df(
        spark, [(*row, "a" if row[1] else None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    result_df = stage(spark, edge_case_df, tables_dir)
    assert result_df.columns == edge_case_df.columns + ["copy_no"] * (name == "mixing")
    assert {row[:2] for row in result_df.collect()} <= set(EDGE_CASE_ROWS)
    assert stage(spark, edge_case_df.limit(0), tables_dir).collect() == []
