"""Tests for streaming jobs with worst-case arrival order and a restart after each input file."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentmill.operators.bounded import create_small_dataframe
from rentmill.plans.layout import SILVER_MODEL, SUBURB_MODEL, bronze_table
from rentmill.sources.warehouse import Table
from rentmill.streaming import ingest, monitors, rents
from rentmill.streaming.feed import REPLAY_BATCHES, read_feed_stream
from tests.support.compare import assert_same_rows
from tests.support.inputs import arrow_table, at, feed_record, write_inputs

URL = "https://test.example/one"


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write records to one landing file, then run a job until all available data is processed."""
    landing_dir = tmp_path / "landing"
    file_ids = itertools.count()
    landing_dir.mkdir()

    def run(job, *records: dict) -> None:
        if records:
            path = landing_dir / f"{next(file_ids)}.parquet"
            pq.write_table(arrow_table("listing_feed", records), path)
        writer = job(read_feed_stream(spark, str(landing_dir)), warehouse)
        writer.trigger(availableNow=True).start().awaitTermination()

    return run


@pytest.fixture
def crash(deliver, monkeypatch):
    """Like `deliver`, but fail after writing to the given table, before Spark commits the batch."""

    def run(table_name: str, job, *records: dict) -> None:
        original_append = Table.append

        def append_and_fail(table: Table, *args) -> None:
            original_append(table, *args)
            assert Path(table.path).name != table_name, "planned crash"

        with monkeypatch.context() as patch:
            patch.setattr(Table, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="planned crash"):
                deliver(job, *records)

    return run


def make_observation(record_id: int, day: int | None, price: str) -> dict:
    return feed_record(
        record_id, url=URL, scraped_at=day and at(day), price_display=price
    )


def test_crash_between_bronze_and_silver_does_not_duplicate_rows(
    deliver, crash, warehouse
):
    crash(
        "bronze_rentals",
        ingest.land_in_layers,
        feed_record(1),
        feed_record(2, locality="-"),
    )
    deliver(ingest.land_in_layers, feed_record(1))
    assert_same_rows(
        bronze_table(warehouse).read().select("row_id"), [(1,), (1,), (2,)]
    )
    assert_same_rows(
        SILVER_MODEL.table(warehouse).read().select("row_id"), [(1,), (1,)]
    )


def test_deduplication_state_survives_crash(deliver, crash, warehouse):
    on_time = feed_record(1, received_at=at(1, 25))
    late = feed_record(2, received_at=at(1, 25.01))
    crash("feed_records", ingest.keep_first_deliveries, on_time, on_time)
    deliver(ingest.keep_first_deliveries, late, on_time)
    deduplicated_df = ingest.deduplicated_records_table(warehouse).read()
    assert_same_rows(
        deduplicated_df.select("record_id", "is_late"), [(1, False), (2, True)]
    )


def test_aggregates_count_replayed_batch_once(deliver, crash, warehouse):
    crash("live_suburb_signals", rents.track_suburb_signals, feed_record(1, state=None))
    deliver(
        rents.track_suburb_signals,
        *[feed_record(2, state=None, price_display="1000")] * 4,
    )
    signals_df = rents.suburb_signal_table(warehouse).read().drop("last_received_at")
    assert_same_rows(
        signals_df, [("Ryde", None, 5, 900.0, 500.0, 1000.0, "Low Demand")]
    )


def test_stale_record_does_not_overwrite_latest(deliver, crash, warehouse):
    crash(
        "latest_listings", ingest.track_latest_listings, make_observation(2, 5, "520")
    )
    stale_records = [
        make_observation(1, 5, "1"),
        make_observation(8, 4, "2"),
        make_observation(9, None, "3"),
    ]
    deliver(ingest.track_latest_listings, *stale_records)
    latest_df = ingest.latest_listing_table(warehouse).read()
    assert_same_rows(latest_df.select("record_id", "weekly_rent"), [(2, 520.0)])


def test_late_record_retracts_and_corrects_price_changes(deliver, warehouse):
    def read_price_changes():
        changes_df = rents.filter_price_changes(
            rents.observation_table(warehouse).read()
        )
        return changes_df.select("record_id", "old_rent", "new_rent", "direction")

    deliver(
        rents.track_rents,
        make_observation(1, 2, "500"),
        make_observation(2, 6, "600"),
        make_observation(3, 9, "600"),
    )
    assert_same_rows(read_price_changes(), [(2, 500.0, 600.0, "rise")])
    deliver(
        rents.track_rents,
        make_observation(4, 4, "600"),
        make_observation(5, 7, "700"),
        make_observation(2, 6, "600"),
    )
    assert_same_rows(
        read_price_changes(),
        [
            (4, 500.0, 600.0, "rise"),
            (5, 600.0, 700.0, "rise"),
            (3, 700.0, 600.0, "cut"),
        ],
    )


def test_late_record_updates_its_event_time_window(deliver, warehouse):
    deliver(monitors.track_hourly_quality, *map(feed_record, range(3)))
    deliver(
        monitors.track_hourly_quality, feed_record(9, locality=None, received_at=at(14))
    )
    hourly_df = monitors.hourly_quality_table(warehouse).read()
    assert_same_rows(hourly_df, [(at(1), 4, 1, 0, 1, "warn")])


def test_late_record_splits_outage(deliver, warehouse):
    def read_outages():
        return monitors.find_outages(
            monitors.activity_table(warehouse).read(), at(6)
        ).drop("dataset")

    records = [
        feed_record(n, received_at=at(1, hours)) for n, hours in enumerate([0, 72, 25])
    ]
    ongoing_outage = (at(4), None, 48.0, "warn")
    deliver(monitors.track_activity, *records[:2])
    assert_same_rows(read_outages(), [(at(1), at(4), 72.0, "error"), ongoing_outage])
    deliver(monitors.track_activity, records[2])
    assert_same_rows(read_outages(), [(at(1, 25), at(4), 47.0, "warn"), ongoing_outage])


def test_alert_is_raised_once_and_only_outside_thresholds(spark, deliver, warehouse):
    suburbs = [
        ("Ryde", "NSW", 20, 500.0),
        ("Ryde", "VIC", 19, 500.0),
        ("Ryde", None, 20, 500.0),
    ]
    schema = (
        "locality string, state string, total_listings int, median_weekly_rent double"
    )
    SUBURB_MODEL.table(warehouse).replace(
        create_small_dataframe(spark, suburbs, schema)
    )
    listings = [("NSW", price) for price in ("249.99", "250", "1000", "1001")]
    listings += [("VIC", "1"), (None, "1")]
    records = [
        feed_record(n, state=s, price_display=p) for n, (s, p) in enumerate(listings)
    ]
    for _ in range(2):
        deliver(rents.raise_rent_alerts, *records)
    alerts_df = rents.alert_table(warehouse).read()
    assert_same_rows(
        alerts_df.select("record_id", "direction"), [(0, "low"), (3, "high")]
    )


def test_replay_uses_multiple_batches_and_is_idempotent(spark, warehouse, tmp_path):
    records = [feed_record(day, received_at=at(day)) for day in range(1, 10)]
    data_dir = write_inputs(tmp_path / "tables", listing_feed=records)
    for _ in range(2):
        assert ingest.stream_bronze_silver(spark, data_dir, warehouse.root).count() == 9
    assert bronze_table(warehouse).version().number == REPLAY_BATCHES
