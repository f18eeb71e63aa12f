"""Parse room counts by their leading number. Silver concatenates all digits, so 1.5 becomes 15."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from rentmill.functions.parsing import parse_leading_count
from rentmill.functions.text import strip_ends
from rentmill.plans.silver import silver_columns
from rentmill.sources.inputs import read_input

ROOM_SOURCES = {
    "bedrooms": "bedrooms_raw",
    "bathrooms": "bathrooms_raw",
    "parking_spaces": "parking_raw",
}


def repair_room_counts(bronze_df: DataFrame) -> DataFrame:
    """Add room counts (0 bedrooms for a studio) and flag mismatches with Silver in ``differs``."""
    counts = {name: parse_leading_count(col(name)) for name in ROOM_SOURCES}
    studio_bedrooms = when(col("bedrooms").rlike(r"(?i)\Astudio\z"), 0)
    counts["bedrooms"] = coalesce(counts["bedrooms"], studio_bedrooms)
    silver_counts = struct(
        *(silver_columns()[name].alias(name) for name in ROOM_SOURCES)
    )
    return (
        bronze_df.withColumns(
            {name: strip_ends(col(raw)) for name, raw in ROOM_SOURCES.items()}
        )
        .withColumns(counts)
        .withColumn("differs", struct(*ROOM_SOURCES) != silver_counts)
    )


def room_count_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse room counts by their leading number and flag rows that differ from Silver."""
    repaired_df = repair_room_counts(read_input(spark, data_dir, "bronze_rentals"))
    return repaired_df.select("row_id", *ROOM_SOURCES, "differs")
