"""End-to-end CLI tests, from CSV input to query results. All listings are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rentmill.cli import main
from tests.support.inputs import arrow_table, feed_record

CONFIG = Path(__file__).parents[1] / "conf" / "datasets.yml"
HEADER = "price_display,propertyType,locality,state\n"
LISTINGS = HEADER + "500,unit,ryde,nsw\n700,house,kew,vic\n" * 50


@pytest.fixture
def command(spark, warehouse):
    def run_cli(*args: object) -> int:
        return main([*map(str, args), "--warehouse", warehouse.root], spark)

    return run_cli


def test_incremental_load_and_full_refresh_from_landing_dir(
    command, warehouse, tmp_path
):
    source_dir = tmp_path / "landing" / "main_rentals"
    source_dir.mkdir(parents=True)
    options = ("--config", CONFIG, "--input", source_dir.parent)
    row_counts = []
    files = {"week 1": LISTINGS, "resent": LISTINGS, "next": LISTINGS + "1,,Kew,"}
    for name, text in files.items():
        (source_dir / f"{name}.csv").write_text(text)
        assert command("load", *options) == 0
        row_counts.append(warehouse.scan("bronze", "bronze_rentals").count())
    assert row_counts == [100, 100, 201]
    assert command("compact") == 0
    assert len(warehouse.scan("bronze", "bronze_rentals").inputFiles()) == 1

    assert command("refresh", *options) == 1
    files = warehouse.scan("silver", "silver_rentals").groupBy("_source_file").count()
    assert dict(files.collect()) == {
        "week 1.csv": 100,
        "resent.csv": 100,
        "next.csv": 101,
    }


def test_stream_processes_available_data_and_exits(command, warehouse, tmp_path):
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    pq.write_table(
        arrow_table("listing_feed", [feed_record(1)]), landing_dir / "first.parquet"
    )
    assert command("stream", "layers", "--input", landing_dir) == 0
    assert warehouse.scan("silver", "silver_rentals").count() == 1


def test_jobs_are_listed_and_run_by_name(spark, command, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "most expensive" in capsys.readouterr().out
    output_dir = tmp_path / "result"
    assert (
        command(
            "run", "state_leaderboard", "--input", small_dir, "--output", output_dir
        )
        == 0
    )
    assert "national_rent_rank" in spark.read.parquet(str(output_dir)).columns
