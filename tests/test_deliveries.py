"""Test reading, auditing and loading delivered files against Python's CSV reader."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from rentmill.catalog import sql_definition
from rentmill.jobs.drills import bronze_ingest_restart
from rentmill.jobs.file_ledger import IncrementalLoader
from rentmill.jobs.file_loads import bronze_ingest_files, ingest_deliveries
from rentmill.jobs.refresh import daily_refresh
from rentmill.plans.layout import GOLD_MODELS, SILVER_MODEL, bronze_table
from rentmill.quality.files import csv_shape_audit, file_load_gate, header_drift_report
from rentmill.settings import DEFAULT_RUN, DatasetSpec, QualityRule, Run
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.inputs import at, delivery, frame, write_inputs
from tests.support.plain_ingest import load_reference_files

SOURCE = "agency_direct"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_file_load_gate_matches_reference(spark, data_dir):
    expected = [
        (
            *(file.delivery[name] for name in ("file_id", "dataset", "file_name")),
            file.records and len(file.records) - 1,
            file.verdict,
            file.loadable,
        )
        for file in load_reference_files(data_dir)
    ]
    assert_same_rows(file_load_gate(spark, data_dir), expected)


def test_header_drift_report_matches_reference(spark, data_dir):
    def normalize_header(name: str) -> str:
        return name.replace(" ", "_").lower().strip()

    expected = []
    for file in (file for file in load_reference_files(data_dir) if file.records):
        header_counts = Counter(file.records[0])
        expected_headers = set(file.headers.values())
        extra = header_counts.keys() - expected_headers
        missing = expected_headers - header_counts.keys()
        for finding, names, match_candidates in (
            ("mapped", expected_headers - missing, ()),
            ("extra", extra, missing),
            ("missing", missing, extra),
        ):
            for name in names:
                has_near_match = normalize_header(name) in map(
                    normalize_header, match_candidates
                )
                file_id = file.delivery["file_id"]
                expected.append(
                    (
                        file_id,
                        name,
                        normalize_header(name),
                        finding,
                        header_counts[name],
                        has_near_match,
                    )
                )
    assert_same_rows(header_drift_report(spark, data_dir), expected)


def test_shape_audit_counts_and_quarantines_ragged_records(spark, data_dir, warehouse):
    expected_counts, expected_ragged = [], []
    for file in (file for file in load_reference_files(data_dir) if file.records):
        file_id, (header_width, *record_widths) = file.delivery["file_id"], map(
            len, file.records
        )
        short_count = sum(w < header_width for w in record_widths)
        long_count = sum(w > header_width for w in record_widths)
        expected_counts.append(
            (
                file_id,
                header_width,
                record_widths.count(header_width),
                short_count,
                long_count,
            )
        )
        expected_ragged += [
            (file_id, header_width, n, w)
            for n, w in enumerate(record_widths, 1)
            if w != header_width
        ]
    assert_same_rows(csv_shape_audit(spark, data_dir, warehouse.root), expected_counts)
    assert_same_rows(
        warehouse.scan("quality", "ragged_records").drop("record"), expected_ragged
    )


def test_ingestion_stores_loadable_records_and_reports_rejected_files(
    spark, data_dir, warehouse
):
    files = load_reference_files(data_dir)
    bronze_df = bronze_ingest_files(spark, data_dir, warehouse.root, DEFAULT_RUN)
    assert_same_rows(
        bronze_df, (row.values() for file in files for row in file.bronze_rows())
    )
    assert_same_rows(
        warehouse.scan("quality", "rejected_files").select("file_id", "verdict"),
        [
            (file.delivery["file_id"], file.verdict)
            for file in files
            if not file.loadable
        ],
    )


def test_restarted_load_matches_uninterrupted_load(spark, awkward_dir):
    def arrival_sort_key(file) -> tuple:
        return file.delivery["received_at"], file.delivery["file_id"]

    expected, seen = [], set()
    for file in sorted(load_reference_files(awkward_dir), key=arrival_sort_key):
        dedup_key = file.delivery["dataset"], file.delivery["file_bytes"]
        is_duplicate = dedup_key in seen and dedup_key[1] is not None
        seen.add(dedup_key)
        warnings = (
            [] if is_duplicate else [row["_dq_warnings"] for row in file.bronze_rows()]
        )
        outcome = (
            "duplicate" if is_duplicate else "loaded" if file.loadable else "rejected"
        )
        warned_row_count = sum(map(bool, warnings))
        expected.append(
            (file.delivery["file_id"], outcome, len(warnings), warned_row_count)
        )
    assert_same_rows(bronze_ingest_restart(spark, awkward_dir), expected)


def test_files_arriving_during_outage_load_exactly_once(spark, warehouse):
    loader = IncrementalLoader(warehouse, [DatasetSpec(SOURCE, {"locality": "town"})])
    original = delivery(5, b"town\nRyde\nRyde", received_at=at(5))
    earlier_duplicate = delivery(1, original["file_bytes"], received_at=at(1))
    before_outage_df, after_outage_df = (
        frame(spark, "listing_files", files)
        for files in (
            [original],
            [original, earlier_duplicate, delivery(7, b"town\nBondi")],
        )
    )
    loader.write_rows(before_outage_df, DEFAULT_RUN)
    loader.load(after_outage_df, DEFAULT_RUN)
    expected = [(1, "duplicate", 0, 0), (5, "loaded", 2, 0), (7, "loaded", 1, 0)]
    assert_same_rows(loader.report(), expected)

    committed_versions = loader.bronze.version(), loader.ledger.version()
    loader.load(after_outage_df, DEFAULT_RUN)
    assert (loader.bronze.version(), loader.ledger.version()) == committed_versions


def test_daily_refresh_builds_every_layer_and_is_idempotent(
    spark, awkward_dir, warehouse, tmp_path
):
    rows = [
        row for file in load_reference_files(awkward_dir) for row in file.bronze_rows()
    ]
    reference_dir = write_inputs(tmp_path / "by_hand", bronze_rentals=rows)

    suburbs_df = daily_refresh(spark, awkward_dir, warehouse.root, DEFAULT_RUN)
    assert_matches_sql(suburbs_df, reference_dir, sql_definition("gold_suburb_summary"))
    report_df = warehouse.scan("quality", "test_results")
    assert_matches_sql(report_df, reference_dir, sql_definition("quality_suite"))

    tables = [
        bronze_table(warehouse),
        *(m.table(warehouse) for m in (SILVER_MODEL, *GOLD_MODELS)),
    ]
    daily_refresh(spark, awkward_dir, warehouse.root, DEFAULT_RUN)
    assert [table.version().number for table in tables] == [1] * 5


def test_ingestion_uses_configured_table_and_load_strategy(spark, warehouse, caplog):
    rules = (QualityRule("has_state", "not_null", "state"),)
    spec = DatasetSpec(SOURCE, {"locality": "town", "state": "state"}, rules)
    append_spec = replace(spec, bronze_table="history", load_strategy="append")
    files_df = frame(
        spark, "listing_files", [delivery(1, b"town,State\nRyde,NSW\nKew,VIC")]
    )
    for run_id in ("first", "first", "second"):
        ingest_deliveries(files_df, [append_spec], warehouse, Run(run_id))
    assert warehouse.scan("bronze", "history").count() == 4
    assert caplog.text.count("2 rows, 2 with warnings [has_state=2]") == 2
    assert (
        "lacks the configured column 'state'" in caplog.text
        and "Skipped" in caplog.text
    )
    with pytest.raises(ValueError, match="bronze_table"):
        ingest_deliveries(
            files_df, [append_spec, replace(spec, name="other")], warehouse, Run()
        )
