"""Helpers for generating small synthetic corpora and querying input corpus tables with DuckDB."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rentmill.llm.tables import SCHEMAS
from rentmill.operators.bounded import create_small_dataframe

SYLLABLES = "an be ci do en fa gu he in jo ka le mi no or pa re si tu ve ñé".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    punctuation = chance.choices(["", ",", ".", ".\n"], [20, 2, 2, 1], k=count)
    return " ".join(map(str.__add__, generate_words(chance, count), punctuation))


def junk(chance: random.Random, count: int) -> str:
    """Generate deliberately low-quality synthetic text."""
    words = generate_words(chance, count)
    return chance.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            "### ".join(words),
            " | ".join(words),
        ]
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def query_corpus(data_dir: str | Path, query: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(query).fetchall()
