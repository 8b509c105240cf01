from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error

from reelcart import storage, workspace
from reelcart.session import map_concurrently
from reelcart.sinks import merge_table
from reelcart.sinks.batch_table import BatchTable
from reelcart.sinks.images import write_images
from reelcart.sinks.merge_table import MergeTable, upsert_by_key
from reelcart.sinks.results import write_report, write_table
from tests.support import make_df, read_report_lines, rows_of, sorted_rows

COUNTS_SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.qualify_path(spark, file).startswith(checkpoint_dir) for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_report_preserves_order_across_part_files(spark, like_a_cluster, tmp_path):
    df = spark.range(500).repartition(5).withColumn("line", col("id").cast("string"))
    write_report(df, str(tmp_path), "report", order=["id"])
    assert len(list(tmp_path.glob("report/part-*"))) > 1
    assert read_report_lines(tmp_path / "report") == [str(n) for n in range(500)]


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "part-0.csv").write_text("keep")
    write_table(spark.range(5), str(tmp_path), "result")
    assert rows_of(write_table(spark.range(1), str(tmp_path), "result")) == [(0,)]
    with pytest.raises(FileExistsError, match="mine"):
        write_table(spark.range(1), str(tmp_path), "mine")
    assert (tmp_path / "mine" / "part-0.csv").read_text() == "keep"


def test_write_images_confines_unsafe_file_names_to_output_dir(spark, tmp_path):
    names = ["a/b c%20.gz", "../up", "/root", "nul\0", "x" * 300, "x" * 301]
    df = make_df(
        spark,
        [*((name, b"data") for name in names), ("none",)],
        "name string, c binary",
    )
    written = write_images(df, str(tmp_path / "out dir"), col("name"), "c")
    assert [row.name for row in written.collect()] == [*names, "none"]
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [path.read_bytes() for path in files] == [b"data"] * len(names)
    assert all(path.is_relative_to(tmp_path / "out dir") for path in files)
    assert tmp_path / "out dir" / names[0] in files


def test_rewriting_batch_overwrites_its_previous_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().count() == 0
    for batch_id, size in [(0, 1), (1, 5), (1, 2)]:
        table.write(spark.range(size), batch_id)
    assert sorted_rows(table.read()) == [(0, 0), (0, 1), (1, 1)]


def test_merge_is_idempotent_across_runs(spark, tmp_path):
    updates = make_df(spark, [("a", 1), ("a", 2), (None, 1)], COUNTS_SCHEMA)
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    assert table.read().count() == 0
    assert table.merge(updates, "monday") and table.merge(updates, "tuesday")
    reopened = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    assert not reopened.merge(updates, "monday")
    assert sorted_rows(reopened.read()) == [(None, 2), ("a", 6)]
    assert spark.read.parquet(*reopened.live_folders()).agg(F.sum("n")).first() == (8,)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    updates = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    table.merge(updates, "first")
    with pytest.raises(PySparkException):
        table.merge(
            updates.repartition(2).withColumn("n", raise_error("lost")), "second"
        )
    reopened = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    assert rows_of(reopened.read()) == [("a", 1)]
    assert reopened.merge(updates, "second")
    assert rows_of(reopened.read()) == [("a", 2)]


def test_merge_from_stale_writer_is_rejected(spark, tmp_path):
    updates = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    writer, stale_writer = (
        MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up) for _ in range(2)
    )
    writer.merge(updates, "one")
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.merge(updates, "other")
    assert rows_of(MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up).read()) == [
        ("a", 1)
    ]


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, upsert_by_key("key"))
    table.merge(spark.range(20_000).selectExpr("string(id) AS key", "0L AS n"), "bulk")
    (bulk_dir,) = table.live_folders()
    for step in range(1, 9):
        table.merge(
            make_df(spark, [("0", step), (str(step), 1)], COUNTS_SCHEMA),
            f"change {step}",
        )
        assert table.live_folders()[0] == bulk_dir and len(table.live_folders()) <= 5
    assert rows_of(table.read().agg(count("*"), F.sum("n"))) == [(20_000, 16)]


def test_cleanup_deletes_only_directories_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return MergeTable(
            spark, str(tmp_path), COUNTS_SCHEMA, add_up, retention_seconds=0
        )

    updates = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(merge_table, "_own_folders", {})
        open_table().merge(updates, "an earlier run")
    (previous_run_dir,) = open_table().live_folders()
    for change_id in "abcde":
        open_table().merge(updates, change_id)
    table = open_table()
    assert set(tmp_path.glob("v*")) == set(
        map(Path, [previous_run_dir, *table.live_folders()])
    )
    assert table.replaced_folders() == [previous_run_dir]
    assert rows_of(table.read()) == [("a", 6)]


def test_opening_table_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    for version in range(1, 1001):
        (tmp_path / "_commits" / str(version)).mkdir(parents=True)
        (tmp_path / "_commits" / str(version) / f"1.v{version}.change").touch()
    list_calls, list_names = [], storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    assert table.version == 1000 and not table.has_change("new")
    assert len(list_calls) < 30


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, workspace.materialize, [spark.range(3)])
        files = scoped_df.inputFiles()
    assert files and not any(storage.exists(spark, file) for file in files)
    assert outer_df.count() == 3
