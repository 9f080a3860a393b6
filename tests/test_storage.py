from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mailscope import scratch
from mailscope.session import run_concurrently, temporary_settings
from mailscope.sources import filesystem
from mailscope.sources.stored import VersionedTable
from tests.support.compare import assert_rows
from tests.support.frames import make_df, write_files

SCHEMA = "key int, total bigint"


def make_totals_table(path):
    return VersionedTable(
        str(path),
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )


def test_batches_are_merged_exactly_once(spark, tmp_path):
    table = make_totals_table(tmp_path / "table")
    assert (table.version(spark), table.read(spark).count()) == (-1, 0)
    for version in (0, 1, 1, 0, 2):
        table.merge(
            make_df(spark, SCHEMA, [(None, 1), (None, 1), (version, 5)]), version
        )
    assert_rows(
        make_totals_table(tmp_path / "table").read(spark),
        [(None, 6), (0, 5), (1, 5), (2, 5)],
    )
    assert_rows(
        table.read(spark, keys=make_df(spark, "key int", [(1,), (9,)])), [(1, 5)]
    )


def test_small_batch_does_not_rewrite_large_table(spark, tmp_path):
    table = make_totals_table(tmp_path)
    table.merge(make_df(spark, SCHEMA, [(key, key) for key in range(20_000)]))
    for _ in range(2):
        table.merge(make_df(spark, SCHEMA, [(7, 1)]))
    version_types = [
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())
    ]
    assert version_types == ["full", "changes", "changes"]
    assert_rows(table.read(spark).filter("key = 7"), [(7, 9)])


def test_failed_merge_preserves_previous_version(spark, tmp_path):
    table = make_totals_table(tmp_path)
    table.merge(make_df(spark, SCHEMA, [(1, 1)]))
    failing_df = spark.range(3).selectExpr(
        "int(id) AS key", "if(id < 2, id, raise_error('x')) AS total"
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df)
    # Simulate the partial output left by a killed writer.
    write_files(
        tmp_path / f"0000000001-full-{'0' * 32}", {"part-0.parquet": "half a file"}
    )
    assert_rows(table.read(spark), [(1, 1)])
    table.merge(make_df(spark, SCHEMA, [(1, 2)]), version=1)
    assert_rows(table.read(spark), [(1, 3)])


def test_cleanup_removes_only_old_versions_from_same_run(spark, tmp_path):
    make_totals_table(tmp_path).replace(make_df(spark, SCHEMA, [(0, 0)]))
    table = make_totals_table(tmp_path)
    for version in range(1, 5):
        table.replace(make_df(spark, SCHEMA, [(0, version)]))
    assert sorted(int(version_dir.name[:10]) for version_dir in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert_rows(table.read(spark), [(0, 4)])


def test_publish_if_absent_is_atomic(spark, tmp_path):
    def write(staging_dir):
        filesystem.write_text_file(spark, f"{staging_dir}/note", "é")

    def write_then_fail(staging_dir):
        write(staging_dir)
        raise InterruptedError

    target = str(tmp_path / "result")
    with pytest.raises(InterruptedError):
        scratch.publish_if_absent(spark, target, write_then_fail)
    assert list(tmp_path.iterdir()) == []
    assert scratch.publish_if_absent(spark, target, write)
    assert not scratch.publish_if_absent(spark, target, write_then_fail)
    assert filesystem.read_text_file(spark, f"{target}/note") == "é"


def test_intermediate_tables_are_staged_in_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_scratch_root(spark)
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with (
        temporary_settings(spark, settings),
        temporary_settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}),
    ):
        staged_df = scratch.stage_as_parquet(spark.range(3), "numbers")
        with scratch.cleared_afterwards(spark):
            scratch.stage_as_parquet(staged_df, "passing")
            assert list(tmp_path.glob("mailscope-*/passing-*"))
    assert not list(tmp_path.glob("mailscope-*/passing-*"))
    assert staged_df.count() == 3
    assert list(tmp_path.glob("mailscope-*/numbers-*/*.parquet"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_partial_writes_are_not_visible_in_output_dir(spark, tmp_path):
    def write(staging_dir):
        filesystem.write_text_file(spark, f"{staging_dir}/first-half")
        assert list((tmp_path / "out").iterdir()) == []
        filesystem.write_text_file(spark, f"{staging_dir}/second-half")

    assert scratch.publish_if_absent(spark, f"{tmp_path}/out/ranks", write)
    written = sorted(path.name for path in (tmp_path / "out").rglob("[!.]*"))
    assert written == ["first-half", "ranks", "second-half"]


def test_publish_stages_next_to_target_when_move_fails(spark, tmp_path, monkeypatch):
    def write(staging_dir):
        assert staging_dir.startswith(f"{tmp_path}/_draft-")
        filesystem.write_text_file(spark, f"{staging_dir}/note")

    monkeypatch.setattr(
        filesystem.ManagedDirectory, "move_to", lambda self, other: False
    )
    assert scratch.publish_if_absent(spark, f"{tmp_path}/ranks", write)
    assert sorted(path.name for path in tmp_path.rglob("[!.]*")) == ["note", "ranks"]


def test_concurrent_actions_share_scratch_dir_and_propagate_errors(spark):
    with scratch.cleared_afterwards(spark):
        parent_dir = scratch.new_scratch_path(spark, "own").rpartition("/")[0]
        scratch_path, value = run_concurrently(
            spark, lambda: scratch.new_scratch_path(spark, "other"), lambda: 2
        )
    assert (scratch_path.rpartition("/")[0], value) == (parent_dir, 2)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
