"""Test CSV scanning and ingestion from disk, including a Bronze-to-Gold end-to-end example."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rentmill.jobs.build import build_warehouse
from rentmill.jobs.file_loads import bronze_ingest
from rentmill.jobs.refresh import audit_warehouse
from rentmill.plans.layout import bronze_table
from rentmill.quality.checks import QualityError
from rentmill.settings import DEFAULT_RUN, load_specs_from_yaml
from rentmill.sources.csv_files import MalformedFileError, csv_scan
from tests.support.compare import assert_same_rows
from tests.support.plain_ingest import read_records

SPEC = load_specs_from_yaml(Path(__file__).parents[1] / "conf" / "datasets.yml")[
    "main_rentals"
]
NO_QUALITY_GATE_SPEC = replace(SPEC, rules=SPEC.rules[:2])

# These listings are synthetic test data.
TEN_LISTINGS = """\
price_display,propertyType,locality,state,bedrooms,bathrooms,parking
400,House,o'connor,act,2,1,1
700,unit,O'CONNOR,ACT,3+,2,-
550,Unit,braddon,act,Studio,1,0
399.99,unit,lyneham,act,0,1.5,1
1200,house,brighton-le-sands,nsw,4,2,2
0,house,brighton-le-sands,nsw,3,1,1
$650 pw,house,ryde,nsw,2,1,1
N/A,house,,nsw,2,1,1
500,,ryde,nsw,1,1,0
1300,house,nowhere,,5,3,2
"""


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(
        text: str, name: str = "listings.csv", encoding: str = "utf-8"
    ) -> Path:
        path = tmp_path / "in" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode(encoding))
        return path

    return write_csv


def ingest(warehouse, spec, path):
    bronze_ingest(warehouse.spark, spec, path, warehouse, DEFAULT_RUN)
    return bronze_table(warehouse)


@pytest.mark.parametrize("encoding", ["latin-1", "cp1252", "utf-16"])
def test_reads_fields_as_strings_and_preserves_quoted_delimiters(
    spark, csv_file, encoding
):
    path = csv_file(
        'code;Résumé\r\n0800;"a;""b""\r\nc\\"\r\n\r\n 1 \r\n2;x;y', encoding=encoding
    )
    df = csv_scan(spark, path, encoding, ";")
    assert df.columns == ["code", "Résumé"]
    assert_same_rows(df, [("0800", 'a;"b"\r\nc\\'), (" 1 ", None), ("2", "x")])


@pytest.mark.parametrize("header", [["a", "A", "a"], ["a", "", " c"]])
def test_strips_byte_order_mark_and_preserves_header_names(spark, csv_file, header):
    df = csv_scan(spark, csv_file(",".join(header) + "\n1,2,3\n", encoding="utf-8-sig"))
    assert (df.columns, df.collect()) == (header, [("1", "2", "3")])


def test_parses_records_across_arbitrary_split_boundaries(spark, csv_file, configure):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    rng = random.Random(1)
    fragments = [*'""\n\n\r,,,ab é\N{BYTE ORDER MARK}', '""', "\r\n", ',"']
    random_text = "".join(rng.choices(fragments, k=12_000))
    text = '\n"a\nb",c,d\n1,"' + "line\n" * 500 + '",3\n' + random_text + 'x"'
    header, *records = read_records(text.encode(), "utf-8", ",")
    df = csv_scan(spark, csv_file(text))
    assert df.columns == header
    assert_same_rows(
        df, [[value or None for value in [*row, "", ""][:3]] for row in records]
    )


def test_raises_on_missing_file_missing_header_or_ragged_record(
    spark, csv_file, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_scan(spark, tmp_path / "absent.csv")
    with pytest.raises(MalformedFileError, match="no header"):
        csv_scan(spark, csv_file("\n"))
    with pytest.raises(MalformedFileError, match="ragged"):
        csv_scan(spark, csv_file("a,b\n1,2,3\n"), strict=True)


def test_each_file_is_mapped_by_its_own_header(warehouse, csv_file, caplog):
    csv_file(",locality,state,locality\n0,Ryde,NSW,x\n", "first week.csv")
    csv_file(",state,locality\n0,VIC,Kew\n", "swapped.csv")
    input_dir = csv_file("locality,State\nBondi,NSW\n", "a+b.csv").parent
    assert_same_rows(
        ingest(warehouse, NO_QUALITY_GATE_SPEC, input_dir)
        .read()
        .select("locality", "state", "_source_file"),
        [("Ryde", "NSW", "first week.csv"), ("Kew", "VIC", "swapped.csv")]
        + [("Bondi", None, "a+b.csv")],
    )
    assert ["a+b.csv" in line for line in caplog.messages if "'state'" in line] == [
        True
    ]
    assert "3 rows, 3 with warnings [price_not_empty=3]" in caplog.text


def test_mixed_line_endings_load_and_malformed_files_leave_table_unchanged(
    warehouse, csv_file
):
    text = "price_display,locality\r\n" + "500,Ryde\r\n" * 150 + "600,Kew\n" * 150
    bronze = ingest(warehouse, SPEC, csv_file(text))
    with pytest.raises(MalformedFileError, match="not valid utf-8"):
        ingest(warehouse, SPEC, csv_file(text + "700,Café", encoding="latin-1"))
    with pytest.raises(MalformedFileError, match="inside a quoted field"):
        ingest(warehouse, SPEC, csv_file(text + '700,"Bondi\n800,Manly\n'))
    assert_same_rows(
        bronze.read().groupBy("locality").count(), [("Ryde", 150), ("Kew", 150)]
    )


def test_rejects_file_below_min_row_count_before_writing(warehouse, csv_file):
    with pytest.raises(QualityError, match="row_count_minimum"):
        ingest(warehouse, SPEC, csv_file(TEN_LISTINGS))
    assert not Path(warehouse.root).exists()


def test_end_to_end_build_matches_hand_computed_results(warehouse, csv_file):
    bronze = ingest(warehouse, NO_QUALITY_GATE_SPEC, csv_file(TEN_LISTINGS))
    expected_warnings = "WARN:not_null_locality:null_locality|WARN:price_not_empty:empty_price_display_raw"
    assert_same_rows(
        bronze.read().select("_dq_warnings"), [("",)] * 9 + [(expected_warnings,)]
    )

    build_warehouse(bronze, warehouse, "example")
    assert warehouse.scan("silver", "silver_rentals").count() == 9
    assert_same_rows(
        warehouse.scan("gold", "gold_suburb_summary").select(
            *(
                "suburb",
                "state",
                "total_listings",
                "stddev_weekly_rent",
                "avg_annual_rent",
            ),
            *(
                "dominant_property_type",
                "avg_bathrooms",
                "pct_mid_range",
                "rent_rank_in_state",
            ),
        ),
        [
            ("Nowhere", None, 1, None, 67600.0, "house", 3.0, 0.0, 1),
            ("Brighton-Le-Sands", "NSW", 1, None, 62400.0, "house", 2.0, 0.0, 1),
            ("O'Connor", "ACT", 2, 212.13, 28600.0, "house", 1.5, 50.0, 1),
            ("Braddon", "ACT", 1, None, 28600.0, "unit", 1.0, 100.0, 1),
            ("Ryde", "NSW", 1, None, 26000.0, None, 1.0, 100.0, 2),
            ("Lyneham", "ACT", 1, None, 20799.48, "unit", 15.0, 0.0, 3),
        ],
    )
    assert_same_rows(
        warehouse.scan("gold", "gold_property_type").select(
            *(
                "property_type",
                "state",
                "median_weekly_rent",
                "avg_annual_rent",
                "avg_parking",
            ),
            *("avg_rent_per_bedroom", "pct_of_state_market", "rent_rank_in_state"),
        ),
        [
            ("unit", "ACT", 550.0, 28599.83, 0.5, 233.33, 75.0, 1),
            ("house", "ACT", 400.0, 20800.0, 1.0, 200.0, 25.0, 2),
            ("house", "NSW", 1200.0, 62400.0, 2.0, 300.0, 100.0, 1),
            ("house", None, 1300.0, 67600.0, 2.0, 260.0, 100.0, 1),
        ],
    )
    assert_same_rows(
        warehouse.scan("gold", "gold_state_summary").select(
            *("state", "unique_localities", "avg_weekly_rent", "median_weekly_rent"),
            *("pct_affordable_under_500", "pct_luxury_over_1200", "avg_bedrooms"),
            *("sample_locality", "national_rent_rank", "pct_of_national_market"),
        ),
        [
            ("NSW", 2, 850.0, 850.0, 0.0, 0.0, 2.5, "Ryde", 1, 33.3),
            ("ACT", 3, 512.5, 475.0, 50.0, 0.0, 1.7, "O'Connor", 2, 66.7),
        ],
    )

    report_df = audit_warehouse(warehouse)
    assert report_df.count() == 22
    assert_same_rows(
        report_df.where("status = 'fail'").select("table_name", "column_name"),
        [
            ("silver_rentals", "property_type"),
            ("gold_suburb_summary", "state"),
            ("gold_property_type", "state"),
        ],
    )
