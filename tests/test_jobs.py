"""Tests for write jobs: quality gates, idempotency, failure recovery and output ordering."""

import logging
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rentmill.jobs import build
from rentmill.jobs.compaction import compact_by_month
from rentmill.jobs.feed_loads import bronze_append_load, load_feed
from rentmill.jobs.incremental import apply_incremental_batch
from rentmill.jobs.loading import load_full_refresh
from rentmill.jobs.rollback import roll_back_failed_runs
from rentmill.market.rankings import state_leaderboard
from rentmill.plans.gold import suburb_summary
from rentmill.plans.layout import GOLD_MODELS, SILVER_MODEL, SUBURB_MODEL, bronze_table
from rentmill.plans.silver import silver_rows
from rentmill.quality.checks import QualityError
from rentmill.settings import DEFAULT_RUN, FEED_SPEC, Run
from rentmill.sources.warehouse import Table, file_path
from tests.support.compare import assert_same_rows
from tests.support.inputs import at, make_bronze_row, feed_record, frame, write_inputs


class SimulatedInterrupt(Exception):
    pass


def stop(*_arguments):
    raise SimulatedInterrupt


@pytest.fixture
def bronze(spark, warehouse) -> Table:
    """Return a bronze table with rows 1 to 3, each from a different pipeline run."""
    rows = [make_bronze_row(n, _pipeline_run_id=f"old-{n}") for n in (1, 2, 3)]
    table = bronze_table(warehouse)
    table.replace(frame(spark, "bronze_rentals", rows))
    return table


def make_feed_df(spark, num_rows: int, **overrides):
    return frame(
        spark,
        "listing_feed",
        (feed_record(n, **overrides) for n in range(2, num_rows + 2)),
    )


@pytest.mark.parametrize(
    ("strategy", "sizes"),
    [
        ("truncate_and_insert", [100] * 3),
        ("append", [103, 103, 203]),
        ("upsert", [101] * 3),
    ],
)
def test_load_is_idempotent_per_run_id(spark, bronze, strategy, sizes):
    spec = replace(FEED_SPEC, load_strategy=strategy)
    for run_id, expected_count in zip(["first", "first", "second"], sizes, strict=True):
        load_feed(make_feed_df(spark, 100), bronze, spec, Run(run_id))
        assert bronze.read().count() == expected_count


@pytest.mark.parametrize(
    ("size", "spec", "run", "error", "message"),
    [
        (99, FEED_SPEC, DEFAULT_RUN, QualityError, "row_count_minimum"),
        (
            100,
            replace(FEED_SPEC, load_strategy="merge"),
            DEFAULT_RUN,
            ValueError,
            "merge",
        ),
        (100, replace(FEED_SPEC, headers={}), DEFAULT_RUN, QualityError, "locality"),
        (100, FEED_SPEC, Run(None), QualityError, "'null_values': 100"),
    ],
    ids=["too few rows", "unknown strategy", "missing columns", "missing lineage"],
)
def test_rejected_batch_writes_nothing(spark, bronze, size, spec, run, error, message):
    with pytest.raises(error, match=message):
        load_feed(make_feed_df(spark, size), bronze, spec, run)
    assert (bronze.version().number, bronze.unused_files()) == (1, [])


def test_full_refresh_rejects_empty_input(bronze):
    with pytest.raises(QualityError, match="'stored_rows': 0"):
        load_full_refresh(bronze.read().limit(0), bronze)
    assert bronze.read().count() == 3


def test_missing_localities_warn_without_failing_load(spark, bronze, caplog):
    with caplog.at_level(logging.WARNING):
        assert (
            load_feed(
                make_feed_df(spark, 100, locality="N/A"), bronze, FEED_SPEC, DEFAULT_RUN
            )
            == 100
        )
    assert "Missing localities" in caplog.text


def test_upsert_quarantines_rows_without_url(spark, warehouse, bronze):
    spec = replace(FEED_SPEC, load_strategy="upsert")
    load_feed(make_feed_df(spark, 100, url=" "), bronze, spec, DEFAULT_RUN)
    assert bronze.read().count() == 3
    assert warehouse.scan("bronze", "bronze_rentals_without_key").count() == 100


def test_quality_gate_logs_exact_row_counts(spark, bronze, caplog):
    with caplog.at_level(logging.INFO, "rentmill"):
        load_feed(
            make_feed_df(spark, 150, price_display=" "), bronze, FEED_SPEC, DEFAULT_RUN
        )
    assert "row_count_minimum: {'rows_found': 150" in caplog.text
    assert "150 rows, 150 with warnings [price_not_empty=150]" in caplog.text


def test_second_batch_without_run_id_is_not_treated_as_retry(
    spark, warehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "tables", listing_feed=map(feed_record, range(100))
    )
    assert [
        bronze_append_load(spark, data_dir, warehouse.root).count() for _ in "12"
    ] == [100, 200]


def test_upsert_and_rollback_rewrite_only_affected_files(spark, warehouse):
    rows = [make_bronze_row(n, _pipeline_run_id=f"old-{n // 10}") for n in range(100)]
    bronze = bronze_table(warehouse)
    bronze.replace(
        frame(spark, "bronze_rentals", rows).repartitionByRange(10, "_pipeline_run_id")
    )
    original_files = set(bronze.read().inputFiles())

    spec = replace(FEED_SPEC, load_strategy="upsert", rules=())
    assert (
        load_feed(make_feed_df(spark, 1), bronze, spec, DEFAULT_RUN, confirm=True) == 10
    )
    assert bronze.version().number == 3
    failed_runs_df = frame(
        spark, "load_runs", [{"run_id": "old-7", "run_status": "failed"}]
    )
    roll_back_failed_runs(bronze, warehouse.table("quality", "failed"), failed_runs_df)
    assert (
        len(original_files - set(bronze.read().inputFiles())),
        bronze.read().count(),
    ) == (2, 90)


def test_compaction_preserves_rows_and_skips_compacted_files(
    spark, warehouse, monkeypatch
):
    table, rows = bronze_table(warehouse), []
    daily_loads = [
        (at(31, 23.99), 9),
        (at(1, month=2), 2),
        (at(2, month=2), 2),
        (at(1, month=3), 35),
    ]
    for ingested_at, num_rows in daily_loads:
        batch = [
            make_bronze_row(len(rows) + n // 2, _ingested_at=ingested_at)
            for n in range(num_rows)
        ]
        table.append(frame(spark, "bronze_rentals", batch).coalesce(1))
        rows += batch
    original_df = table.read()

    with monkeypatch.context() as patch, pytest.raises(QualityError):
        patch.setattr(
            table, "read_files", lambda files: Table.read_files(table, files).distinct()
        )
        compact_by_month(table, max_rows=10)
    assert table.version().number == 4

    assert [compact_by_month(table, max_rows=10) for _ in "12"] == [3, 0]
    assert_same_rows(table.read(), original_df.collect())
    data_files = [
        pq.read_table(uri.removeprefix("file://")) for uri in table.read().inputFiles()
    ]
    months = sorted(
        tuple({t.month for t in file["_ingested_at"].to_pylist()})
        for file in data_files
    )
    assert (
        months[:2] == [(1,), (2,)]
        and set(months[2:]) == {(3,)}
        and len(months) <= 2 + 7
    )
    assert max(map(len, data_files)) <= 10
    assert (
        len(set(map(file_path, original_df.inputFiles())) & set(table.unused_files()))
        == 3
    )


def test_interrupted_rollback_does_not_lose_or_duplicate_rows(
    spark, warehouse, bronze, monkeypatch
):
    statuses = {"old-1": "failed", "old-2": "succeeded"}
    run_log = [
        {"run_id": run_id, "run_status": status} for run_id, status in statuses.items()
    ]
    args = (
        bronze,
        warehouse.table("quality", "failed"),
        frame(spark, "load_runs", run_log),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(bronze, "replace_keys", stop)
        roll_back_failed_runs(*args)
    assert bronze.read().count() == 3

    for _ in range(2):
        roll_back_failed_runs(*args)
        assert_same_rows(bronze.read().select("row_id"), [(2,), (3,)])
        assert_same_rows(warehouse.scan("quality", "failed").select("row_id"), [(1,)])


def test_failed_model_keeps_its_table_and_resume_skips_completed_models(
    warehouse, bronze
):
    stub_models = [
        replace(model, build=lambda silver_df: silver_df.select("state"))
        for model in GOLD_MODELS
    ]

    def get_versions() -> list[int]:
        return [
            model.table(warehouse).version().number
            for model in (SILVER_MODEL, *stub_models)
        ]

    build.build_warehouse(bronze, warehouse, "monday", stub_models)
    with pytest.raises(SimulatedInterrupt):
        models_with_failure = [replace(stub_models[0], build=stop), *stub_models[1:]]
        build.build_warehouse(bronze, warehouse, "tuesday", models_with_failure)
    assert (get_versions(), stub_models[0].table(warehouse).read().count()) == (
        [2, 1, 2, 2],
        3,
    )
    build.build_warehouse(bronze, warehouse, "tuesday", stub_models)
    assert get_versions() == [2, 2, 2, 2]

    bronze.append(bronze.read())
    build.build_warehouse(bronze, warehouse, "tuesday", stub_models)
    assert get_versions() == [3, 3, 3, 3]
    assert (
        dict(SILVER_MODEL.table(warehouse).read().dtypes)["weekly_rent"]
        == "decimal(18,6)"
    )


def test_incremental_batch_interrupted_between_writes_is_applied_once(
    spark, warehouse, bronze, monkeypatch
):
    silver = SILVER_MODEL.table(warehouse)
    suburbs = SUBURB_MODEL.table(warehouse)
    silver.replace(silver_rows(bronze.read()))
    suburbs.replace(suburb_summary(silver.read()))
    high_rent_row = make_bronze_row(
        4, locality="Bondi", price_display_raw="900", _ingested_at=at(2)
    )
    batch_df = frame(spark, "bronze_rentals", [high_rent_row])
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Table, "replace", stop)
        apply_incremental_batch(batch_df, warehouse, "increment")
    for _ in range(2):
        assert_same_rows(
            apply_incremental_batch(batch_df, warehouse, "increment"),
            [("Bondi", "NSW")],
        )
    ranks_df = suburbs.read().select("locality", "total_listings", "rent_rank_in_state")
    assert_same_rows(ranks_df, [("Bondi", 1, 1), ("Ryde", 3, 2)])
    assert silver.read().count() == 4


def test_job_outputs_are_sorted(spark, awkward_dir):
    type_rows = build.gold_property_type(spark, awkward_dir).collect()
    assert type_rows == sorted(
        type_rows, key=lambda r: (r.state is None, r.state, -r.avg_weekly_rent)
    )
    ranks = [
        row.national_rent_rank
        for row in state_leaderboard(spark, awkward_dir).collect()
    ]
    assert ranks == sorted(ranks)
