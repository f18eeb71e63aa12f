"""Tests that warehouse table writes are atomic, idempotent and non-destructive."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count

from rentmill import workspace
from rentmill.concurrency import run_concurrently
from rentmill.operators.bounded import create_small_dataframe
from rentmill.sources.filesystem import Folder
from rentmill.sources.warehouse import Batch, Table, file_path
from rentmill.streaming.sinks import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan


@pytest.fixture
def table(warehouse):
    return warehouse.table("gold", "numbers")


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
    assert ids(table) == [0, 1, 2]


def test_replace_preserves_reader_snapshot_and_old_files(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.where("id > 0")) == 2
    assert (snapshot_df.count(), ids(table)) == (3, [1, 2])
    assert table.unused_files() == sorted(map(file_path, snapshot_df.inputFiles()))


def test_append_resolves_columns_by_name(spark, table):
    table.append(
        create_small_dataframe(spark, [("a", "b")], "first string, second string")
    )
    table.append(
        create_small_dataframe(spark, [("d", "c")], "second string, first string")
    )
    table.append(create_small_dataframe(spark, [("f",)], "second string"))
    with pytest.raises(ValueError, match="third"):
        table.append(create_small_dataframe(spark, [("g",)], "third string"))
    assert_same_rows(table.read(), [("a", "b"), ("c", "d"), (None, "f")])


def test_batch_append_is_idempotent_per_writer(spark, table):
    first_batch = Batch("a", 0)
    batches = [
        first_batch,
        first_batch,
        Batch("b", 0),
        Batch("a", 1),
        first_batch,
        None,
        None,
    ]
    assert [table.append(spark.range(1), batch) for batch in batches] == [
        1,
        0,
        1,
        1,
        0,
        1,
        1,
    ]


def test_replace_keys_rewrites_only_affected_files(spark, warehouse, tmp_path):
    table = warehouse.table("copper", "numbers")
    external_dir = tmp_path / "older data"
    spark.range(0, 100, numPartitions=10).write.parquet(str(external_dir))
    table.adopt(str(external_dir), spark.range(0).schema)
    table.append(spark.range(100, 200, numPartitions=10))
    files_before = set(table.read().inputFiles())

    assert table.replace_keys(spark.range(99, 101), spark.range(500, 501)) == 19
    assert table.replace_keys(spark.range(1)) == 9
    assert ids(table) == [*range(1, 99), *range(101, 200), 500]
    assert len(files_before & set(table.read().inputFiles())) == 17
    assert spark.read.parquet(str(external_dir)).count() == 100
    warehouse.register("copper")
    assert spark.table("copper.numbers").count() == 198


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_repeated_upsert_rewrites_only_updated_rows(
    spark, table, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    table.replace(spark.range(1000, numPartitions=4))
    updates_df = spark.range(0, 1000, 100)
    assert [table.replace_keys(updates_df, updates_df) for _ in range(2)] == [1000, 10]
    assert ids(table) == list(range(1000))


def test_compaction_bounds_folder_count_and_version_metadata(spark, table):
    for n in range(30):
        table.append(spark.range(n, n + 1, numPartitions=1), Batch(f"run-{n}"))
        table.merge_small_appends(width=3)
        version = table.version()
        assert len(version.folders) <= 6 and len(version.batches) == 1
    reopened = Table(spark, table.path)
    assert ids(reopened) == list(range(30)) and reopened.holds(Batch("run-0"))


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, table):
    keyed_table = KeyedTable(table, ["key"], newest_by=["time"], merge_width=3)
    for row in [
        (None, 2, "first"),
        ("a", 1, "other"),
        (None, 2, "second"),
        (None, 1, "stale"),
    ]:
        keyed_table.upsert(
            create_small_dataframe(spark, [row], "key string, time int, value string")
        )
    assert_same_rows(keyed_table.read(), [(None, 2, "second"), ("a", 1, "other")])
    assert len(table.version().folders) == 2


def test_lookup_reads_only_matching_buckets(spark, table):
    keyed_table = KeyedTable(table, ["id"], bucket_by="id")
    keyed_table.upsert(spark.range(5000))
    candidates_df = keyed_table.offered_near(spark.range(7, 9))
    assert {7, 8} <= {
        row.id for row in candidates_df.collect()
    } and candidates_df.count() < 12
    assert "PushedFilters: [In(_bucket" in get_physical_plan(candidates_df)


def test_layer_names_are_trimmed_and_tables_are_queryable_in_sql(spark, warehouse):
    warehouse.materialize(spark.range(2), " platinum ", "pairs")
    warehouse.table("platinum", "pairs").append(spark.range(2))
    warehouse.materialize(spark.range(1), None, "single")
    assert {path.name for path in Path(warehouse.root).iterdir()} == {
        "platinum",
        "default",
    }
    warehouse.register("platinum")
    assert spark.sql("SELECT count(*) FROM platinum.pairs").first()[0] == 4


def test_iteration_state_uses_checkpoint_dir_and_keeps_only_latest_snapshot(spark):
    state = workspace.IterationState()
    first_df, _ = state.advance(spark.range(3), rows=count("*"))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert first_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    second_df, metrics = state.advance(first_df.where("id > 0"), total=F.sum("id"))
    assert (second_df.count(), metrics, first_file.exists()) == (2, {"total": 3}, False)


def test_materialize_result_deletes_intermediate_snapshots(spark):
    files = []

    def compute():
        snapshot_df = workspace.snapshot(spark.range(3))
        files.extend(
            Path(uri.removeprefix("file://")) for uri in snapshot_df.inputFiles()
        )
        return snapshot_df

    result_df = workspace.materialize_result(
        spark, lambda: run_concurrently(spark, [compute])[0]
    )
    assert result_df.count() == 3 and files and not any(file.exists() for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
