import random

import pytest
from pyspark.sql.functions import col, lit

from mailscope.operators import skew, tables
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, get_executed_plan


@pytest.fixture
def separate_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_index_is_contiguous_across_partitions(spark, separate_partitions):
    values = random.Random(3).choices(range(-500, 500), k=3000)
    df = make_df(spark, "value int", zip(values)).repartition(5)
    assert_rows(tables.with_row_index(df, ["value"], "n"), enumerate(sorted(values)))
    assert_rows(tables.with_row_index(df, (), "n").select("n"), zip(range(3000)))
    assert tables.with_row_index(df.limit(0), ["value"], "n").count() == 0


def test_top_n_rows_ignores_float_noise_and_limits_before_shuffle(spark):
    scores = [(1, "b", 0.5000000001), (1, "a", 0.5), (1, "c", 0.1), (2, "d", 0.2)]
    df = make_df(spark, "team int, name string, score double", scores).repartition(2)
    order_by = [tables.desc_rounded("score"), "name"]
    top_by_team_df = tables.top_n_rows(df, 2, order_by, within=["team"])
    assert "row_number(), 2, Partial" in get_executed_plan(top_by_team_df)
    assert_rows(top_by_team_df.select("name", "place"), [("a", 1), ("b", 2), ("d", 1)])
    assert_rows(
        tables.top_n_rows(df, 3, order_by).select("name", "place"),
        zip("abd", (1, 2, 3)),
    )


def test_profile_reports_empty_subsets_and_tables(spark):
    df = make_df(spark, "n int, text string", [(0, " "), (None, ""), (2, None)])
    assert sorted(
        collect_rows(
            tables.profile_columns(df, {"all": lit(True), "none": col("n") > 5})
        )
    ) == [
        ("all", "n", "int", 2, 3),
        ("all", "text", "string", 1, 3),
        ("none", "n", "int", 0, 0),
        ("none", "text", "string", 0, 0),
    ]
    assert tables.profile_columns(df.limit(0)).count() == 2


def test_salting_splits_hot_key_and_preserves_join_result(spark, tiny_limits):
    members = [("hot", n) for n in range(300)] + [
        ("cold", 300),
        ("unknown", 301),
        (None, 302),
    ]
    members_df = make_df(spark, "key string, member int", members)
    key_sizes_df = make_df(
        spark, "key string, size bigint", [("hot", 300), ("cold", 1)]
    )
    hot_keys = skew.HotKeys.find(key_sizes_df, ["key"], "size")
    bucket_counts = collect_rows(
        hot_keys.salt(members_df, "member").groupBy(*hot_keys.join_columns).count()
    )
    assert max(size for *_, size in bucket_counts) < 20

    joined_df = skew.salted_join(
        members_df, key_sizes_df, ["key"], load="size", spread_by="member", how="left"
    )
    assert_rows(
        joined_df, [(key, n, {"hot": 300, "cold": 1}.get(key)) for key, n in members]
    )


def test_no_rows_are_lost_when_hot_keys_exceed_broadcast_limit(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    members = [(n % 5, n) for n in range(100)]
    result_df = skew.with_group_summary(
        make_df(spark, "team int, n int", members), "team", "n"
    )
    assert_rows(result_df, [(team, n, team, 20) for team, n in members])


def test_nested_row_index_is_contiguous_across_partitions(spark, separate_partitions):
    nested_df = spark.range(0, 600, 2).selectExpr(
        "id",
        "transform(sequence(-1, id % 5 - 1), n -> named_struct('child', n)) AS entries",
    )
    parents_df, children_df = tables.with_nested_row_index(
        nested_df.repartition(3).orderBy("id"), "row_no", "entries", "child_no"
    )
    assert_rows(parents_df.select("row_no", "id"), enumerate(range(0, 600, 2)))
    expected_children = [
        (n // 2, n, child) for n in range(0, 600, 2) for child in range(n % 5)
    ]
    assert_rows(
        children_df, [(index, *child) for index, child in enumerate(expected_children)]
    )
