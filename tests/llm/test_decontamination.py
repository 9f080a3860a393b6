import pickle
import random
import re
from contextlib import nullcontext

import numpy as np
import pytest

from mailscope.llm import decontamination, window_index
from mailscope.llm.decontamination import (
    BENCHMARK_BYTES,
    decontaminate,
    find_contamination,
)
from mailscope.llm.words import ALPHANUMERIC_TABLE, split_words
from mailscope.session import temporary_settings
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, lower_ascii, prose
from tests.support.compare import assert_rows
from tests.support.frames import make_df, get_executed_plan


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words_of(item)
        size = min(len(item), 10)
        windows = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("in_parts", [False, True])
def test_find_contamination_matches_brute_force(spark, in_parts):
    rng = random.Random(1)
    long_items = [prose(rng, size) for size in (10, 11, 40)]
    items = [*zip((2, 10, 33), long_items), (4, long_items[2]), (4, long_items[2])]
    items += [(5, "Same ROW"), (6, None), (7, "?!"), (None, "another"), (8, "😀 ß")]
    rows = [
        (1, f"{prose(rng, 20)} {long_items[0]}, {prose(rng, 5)}"),
        (2, " -- ".join(long_items[1].split())),
        (3, " ".join(long_items[2].split()[3:12])),
        (4, " ".join(long_items[2].split()[12:30])),
        (5, f"{prose(rng, 90_000)} {' '.join(long_items)}"),
        *EDGE_CASE_ROWS,
    ]
    size_limit = (
        temporary_settings(spark, {BENCHMARK_BYTES.key: "400"})
        if in_parts
        else nullcontext()
    )
    with size_limit:
        result_df = find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in rows]
    assert_rows(result_df.drop("hit_ranges"), expected)


def test_windows_do_not_cross_document_boundaries(spark):
    documents_df = make_df(
        spark, "doc_id bigint, text string", [(1, "one two"), (2, "three")]
    ).coalesce(1)
    result_df = find_contamination(
        documents_df, make_benchmark_df(spark, [(1, "two three")])
    )
    assert_rows(result_df.select("doc_id", "n_hit"), [(1, 0), (2, 0)])
    assert "Exchange" not in get_executed_plan(result_df)


def test_removes_contaminated_documents_or_spans(spark):
    documents_df = make_documents_df(
        spark, [(1, "Où? What is 2+2, then: stay."), (2, "clean  text"), (3, None)]
    )
    benchmark_df = make_benchmark_df(spark, [(1, "what is 2 + 2")])
    filtered_df = decontaminate(documents_df, benchmark_df)
    spans_removed_df = decontaminate(documents_df, benchmark_df, remove="spans")
    assert filtered_df.columns == spans_removed_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), [(2, "clean  text"), (3, None)])
    assert_rows(
        spans_removed_df.select("doc_id", "text"),
        [(1, "Où? , then: stay."), (2, "clean  text"), (3, None)],
    )


def build_window_index(items):
    words = split_words([text.encode() for text in items.values()], ALPHANUMERIC_TABLE)
    return window_index.WindowIndex.build(words, list(items), window_words=10)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def constant_hashes(hashes, size):
        return np.zeros(max(len(hashes) - size + 1, 0), np.uint64)

    monkeypatch.setattr(window_index, "window_hashes", constant_hashes)
    index = build_window_index(
        {"a": "one two", "b": "", "c": "one twofold", "d": "One, two!"}
    )
    matches = index.occurrences(
        split_words([b"two one", b"x one two"], ALPHANUMERIC_TABLE)
    )
    assert list(matches) == [(1, 1, 3, {"a", "d"})]


def test_serialised_index_size_is_bounded_relative_to_text_size():
    rng = random.Random(2)
    items = {str(n): prose(rng, 200) for n in range(100)}
    assert len(pickle.dumps(build_window_index(items))) < 6 * sum(
        map(len, items.values())
    )


def test_multi_pass_decontamination_does_not_materialise_document_text(
    spark, monkeypatch
):
    stored_dfs = []
    original_store = decontamination.store

    def store_spy(rows, label):
        stored_dfs.append(original_store(rows, label))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "store", store_spy)
    documents_df = make_documents_df(
        spark, [(1, "first item, unshared"), (2, "last item"), (3, "unshared")]
    )
    with temporary_settings(spark, {BENCHMARK_BYTES.key: "15"}):
        filtered_df = decontaminate(
            documents_df,
            make_benchmark_df(spark, [(1, "first item"), (2, "last item")]),
        )
    assert_rows(filtered_df.select("doc_id"), [(3,)])
    assert len(stored_dfs) > 1 and "unshared" not in str(
        [df.collect() for df in stored_dfs]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert decontaminate(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
