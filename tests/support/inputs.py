"""Builders for test input tables. All listings, addresses and malformed files are synthetic."""

import random
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmill.listing import FEED_FIELDS
from rentmill.operators.bounded import create_small_dataframe
from rentmill.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LONG_TEXT = "Sunny home at 7 Test Street with a wide verandah and a shady garden. " * 2
EDGE_VALUES = {
    "price_display_raw": [
        *(
            "0",
            "399.99",
            "400",
            "0400",
            " 400 ",
            "700",
            "1199.99",
            "1200",
            "650",
            "650.00",
        ),
        *(
            "400.03",
            "400.04",
            "599.996",
            "0.0000004",
            "0.0000005",
            "1500000",
            "1000000000000",
        ),
        *(
            "$650",
            "1,200",
            "650 PW",
            "$600 - $700",
            "$2,817 / month",
            "2600pcm",
            "600-pw",
        ),
        *("-5", ".5", "5.", "1e3", "450\n", "６５０", "  ", "<br>", "<b>500</b>"),
    ],
    "property_type": ["House", " UNIT ", "unit\t", "Café", "N/A"],
    "locality": [
        *(
            "o'connor",
            "O'CONNOR",
            "oconnor",
            "brighton-le-sands",
            "3rd ave",
            "McKinnon",
        ),
        *(
            "île  brücke",
            "Ile  Brücke",
            "st. kilda",
            "\u00a0ryde",
            "a",
            "ab",
            "  ",
            "\t",
            " N/A ",
        ),
    ],
    "state": ["nsw", " NSW ", "VIC", "act\t", "N.S.W.", " ", "NA"],
    "postcode": ["0800", "800", " 0800 "],
    "bedrooms_raw": [
        "0",
        "2",
        "3+",
        "1.5",
        "2-3",
        "Studio",
        " STUDIO\t",
        "-1",
        " 2",
        "9" * 11,
    ],
    "bathrooms_raw": ["1", "2.0", "000000000002", "2147483648", "two", "٣"],
    "parking_raw": ["0", "1", "-", "2 total", ":", "/"],
    "amenities_raw": [
        *(
            "Pool, Gym",
            "pool,gym,POOL,",
            '["Pool", "Gym", "Café"]',
            "[]",
            "N/A, nan, None",
        ),
        *("NONE, 'Lift' ,\u2003Air  Con", "Pool, Gym, Lift, Shed, Study"),
    ],
    "description_raw": [
        *(LONG_TEXT, LONG_TEXT + "Renovated.", "x" * 99, "🏡" * 99, "y" * 100),
        *(
            "<p>a</p><p>b</p>",
            "1<2 and 3>2",
            "a < b &amp; c",
            "<div\nclass=x> ÉTÉ </div>\u001f",
        ),
    ],
    "listed_date_raw": [
        *(
            "2025-03-01",
            "2025-03-02",
            "2025-08-28",
            "2025-08-29",
            "2025-04-30 late",
            "2025-3-1",
        ),
        *(
            "2025-03-01T23:30:00+10:00",
            "2025-03-01x",
            "2025-02-30",
            "0000-01-01",
            "1500-06-01",
        ),
        *(
            "03/01/2025",
            "31/2/2025",
            "20250301",
            "20251301",
            "1 MARCH 2025",
            "29 feb 2023",
        ),
        *("Sep 5, 2025", "Sept 5, 2025", " 2025-05-05\t", "2025-03-01\n", "soon"),
    ],
    "agency_name": ["Test Realty", "TEST REALTY", " Other & Co ", "résidences"],
    "source_url": [
        *(f"https://test.example/{n}" for n in range(40)),
        " https://test.example/1 ",
    ],
}
HOT_KEY_VALUES = {
    "locality": "Hot Springs",
    "state": "NSW",
    "postcode": "2000",
    "bedrooms_raw": "2",
}
HOT_KEY_URL = "https://test.example/unavailable"

_HEADER = b"price_display,locality,state,description"
MALFORMED_FILES = [
    None,
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf\r\n" + _HEADER + b"\r\n\r\n500,Ryde,NSW,a\r\n",
    b'\xef\xbb\xbf"price_display",locality\n500,Ryde',
    _HEADER,
    _HEADER + b'\r500,Ryde,NSW,"a\rb"\r600,Kew\r\n700,Bondi\n\r',
    _HEADER + b'\n500,Ryde,NSW,"cut off',
    _HEADER + b'\n500,Ryde,NSW,"cut off after a pair ""',
    _HEADER + b"\n500,R\xe9de,NSW,wrong encoding",
    _HEADER + b'\n500,"Ryde, West",NSW,"two\r\n\r\nlines ""quoted"""\n600',
    _HEADER + b'\n700,a,b,c,d,\n,,,\n \n""\n',
    _HEADER
    + b'\n"N/A"," N/A ",NA,a 6" pipe\n<b>800</b>,"Ry"de,NSW,"'
    + b"long " * 40_000
    + b'"',
    b"locality,locality, state,Price_Display,price display,,\nfirst,second,NSW,1,2,3,4",
]


def at(day: int, hours: float = 0, month: int = 1, year: int = 2026) -> datetime:
    """Return the UTC timestamp ``hours`` after midnight on the given date."""
    return datetime(year, month, day, tzinfo=UTC) + timedelta(hours=hours)


def apply(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    values: Iterable,
    dtype="string",
):
    """Apply a column function to ``values`` and return a dict mapping each input to its result."""
    values = list(values)
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, value {dtype}"
    )
    results = dict(df.select("position", transform(col("value"))).collect())
    return {value: results[position] for position, value in enumerate(values)}


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing fields with null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of ``arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_inputs(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``output_dir``. Omitted tables are written with no rows."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_bronze_row(row_id: int, **values) -> dict:
    """Build a valid Bronze row with a URL unique to ``row_id``."""
    return {
        "row_id": row_id,
        "price_display_raw": "500",
        "property_type": "house",
        "locality": "Ryde",
        "state": "NSW",
        "postcode": "2112",
        "bedrooms_raw": "2",
        "source_url": f"https://test.example/{row_id}",
        "_ingested_at": at(1, year=2025),
        "_source_file": "test.csv",
        "_pipeline_run_id": "test-run",
        "_dq_warnings": "",
    } | values


def feed_record(record_id: int, **values) -> dict:
    """Build a valid feed record with a URL unique to ``record_id``."""
    return {
        "record_id": record_id,
        "dataset": "main_rentals",
        "scraped_at": at(1),
        "received_at": at(1, 1),
        "price_display": "500",
        "locality": "Ryde",
        "state": "NSW",
        "url": f"https://test.example/{record_id}",
    } | values


def delivery(file_id: int, content: bytes | None, **values) -> dict:
    """Build a file delivery record, defaulting to the dataset that has no quality rules."""
    return {
        "file_id": file_id,
        "dataset": "agency_direct",
        "file_name": f"test-{file_id}.csv",
        "received_at": at(1 + file_id % 14),
        "file_bytes": content,
    } | values


def write_edge_case_inputs(base_dir: str, output_dir: Path) -> str:
    """Copy the input tables in ``base_dir`` and add edge-case rows that exercise every rule."""
    rng = random.Random(11)
    tables = {name: read_rows(base_dir, name) for name in SCHEMAS}
    for i in range(900):
        run_index = rng.randrange(60)
        ingested_at = at(
            1, run_index * 24 * (run_index % 7) + rng.choice([0, 0.5, 23.99]), year=2025
        )
        lineage = {"_ingested_at": ingested_at, "_pipeline_run_id": f"test-{run_index}"}
        tables["bronze_rentals"].append(
            make_bronze_row(-i - 1, **_sample_edge_values(rng), **lineage)
        )
    for i in range(500):
        received_at = at(
            rng.choice([1, 2, 3, 7, 8, 12]), rng.choice([0, 1, 1.5, 23.99])
        )
        delay_hours = rng.choice([None, 0, 0.25, 25, 25.01, 90])
        record = feed_record(
            i,
            dataset=rng.choice(
                ["main_rentals", "inland_homes", "agency_direct", "unheard_of"]
            ),
            received_at=received_at,
            scraped_at=(
                None
                if delay_hours is None
                else received_at - timedelta(hours=delay_hours)
            ),
            **{
                FEED_FIELDS[name]: value
                for name, value in _sample_edge_values(rng).items()
            },
        )
        tables["listing_feed"] += [record] * rng.choice([1, 1, 1, 3])
    for run_index, status in enumerate(
        ["failed", "failed", "Failed", "running", "succeeded"]
    ):
        run_record = {
            "run_id": f"test-{run_index * 20}",
            "run_status": status,
            "rows_written": run_index or None,
        }
        tables["load_runs"].append(
            {"dataset": "test", "started_at": at(1), **run_record}
        )
    malformed_deliveries = [
        delivery(-n - 1, content) for n, content in enumerate(MALFORMED_FILES * 2)
    ]
    tables["listing_files"] += [
        *malformed_deliveries,
        delivery(-100, _HEADER, dataset="unheard_of"),
    ]
    return write_inputs(output_dir, **tables)


def _sample_edge_values(rng: random.Random) -> dict:
    values = {
        name: rng.choice([*candidates, "", None])
        for name, candidates in EDGE_VALUES.items()
    }
    if rng.random() < 0.5:
        values |= HOT_KEY_VALUES | {
            "price_display_raw": rng.choice(["480", "500", "510.5", "2600"])
        }
    if rng.random() < 0.3:
        values["source_url"] = HOT_KEY_URL
    elif rng.random() < 0.5:
        values["source_url"] = f"https://test.example/single/{rng.getrandbits(40)}"
    return values
