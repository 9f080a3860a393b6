import math
import random
from collections import Counter

import pytest

from mailscope.llm.mixing import MixConfig, mix_sources, plan_mix
from mailscope.llm.tables import BROADCAST_BYTES
from mailscope.session import temporary_settings
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, split_on_whitespace
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import get_executed_plan

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig((3, 1, 2), total_share=1.5, max_repeats=2)
MANY_BLOCKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_BYTES.key: "0",
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None], [40, 9, 2, 20, 3, 15], k=900
    )
    generated_rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        *((*row, "odd") for row in EDGE_CASE_ROWS),
        (8000, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(make_documents_df(spark, rows, SCHEMA), RECIPE).collect()


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def test_sizes_and_targets_match_brute_force(rows, plan):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = compute_redistributed_targets(sizes)
    expected = [
        (doc_id, len(split_on_whitespace(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_rows([row[:4] for row in plan], expected)


def test_each_source_is_within_one_document_of_its_target(plan):
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
        assert all(
            row.taken == row.size * row.copies <= 2 * row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, plan):
    docs_df = make_documents_df(spark, rows[::-1], SCHEMA)
    with temporary_settings(spark, MANY_BLOCKS_CONF):
        mixed_df = mix_sources(docs_df, RECIPE)
        actual = collect_rows(mixed_df.select("doc_id", "copy_no"))
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert_rows(
        actual, [(row.doc_id, copy + 1) for row in plan for copy in range(row.copies)]
    )
    assert "Python" not in get_executed_plan(mixed_df)


def test_sources_can_be_weighted_by_name(spark):
    rows = [(n, "one two", source) for n, source in enumerate(["a", "b", None] * 10)]
    plan_df = plan_mix(
        make_documents_df(spark, rows, SCHEMA), MixConfig({"a": 9, None: 1})
    )
    assert_rows(
        plan_df.groupBy("source").sum("taken"), [("a", 40), ("b", 0), (None, 20)]
    )


def test_empty_table_and_invalid_config(spark):
    assert plan_mix(make_documents_df(spark, [], SCHEMA), RECIPE).collect() == []
    with pytest.raises(ValueError):
        MixConfig((1, -1))
