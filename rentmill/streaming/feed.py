"""Read the listing feed as a stream, live from a landing directory or replayed from history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from rentmill.plans.bronze import bronze_rows
from rentmill.plans.silver import batch_to_silver
from rentmill.settings import FEED_SPEC
from rentmill.sources.filesystem import Folder
from rentmill.sources.inputs import SCHEMAS, read_input
from rentmill.sources.warehouse import Warehouse

STREAM_RUN_ID = "stream-1"
REPLAY_BATCHES = 3

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def read_feed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the feed's Parquet files as they arrive in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS["listing_feed"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def arrivals_to_bronze(
    feed: DataFrame, *extra_columns: str, run_id: str = STREAM_RUN_ID
) -> DataFrame:
    """Convert feed records to Bronze rows, each with its own ingestion time and source file."""
    source_file = concat("dataset", lit(".csv"))
    passthrough = {
        "row_id": "record_id",
        **{name: name for name in ("dataset", "received_at", *extra_columns)},
    }
    bronze_df = bronze_rows(
        feed, FEED_SPEC, source_file, run_id, col("received_at"), passthrough
    )
    return bronze_df.drop("dataset", "received_at")


def arrivals_to_silver(feed: DataFrame) -> DataFrame:
    """Convert feed records to Silver rows, keeping ``record_id`` and ``scraped_at``."""
    silver_df = batch_to_silver(arrivals_to_bronze(feed, "scraped_at"))
    return silver_df.withColumnRenamed("row_id", "record_id")


def replay(
    data_dir: str,
    job: StreamJob,
    warehouse: Warehouse,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Run a streaming job over the whole recorded feed, e.g. to backfill new tables.

    The feed is split into equal arrival-time intervals, which are landed in order. The job stops
    after each interval and resumes from its checkpoint for the next. Intervals already landed in
    this warehouse are not written again, so a replay is idempotent.
    """
    spark = warehouse.spark
    feed_df = read_input(spark, data_dir, "listing_feed")
    arrival_us = unix_micros("received_at")
    min_us, max_us = feed_df.agg(F.min(arrival_us), F.max(arrival_us)).fillna(0).first()
    interval_us = (max_us - min_us) // num_batches + 1
    landing_dir = f"{warehouse.root}/replayed_feed"
    writer = None
    for start in range(min_us, min_us + num_batches * interval_us, interval_us):
        folder = Folder(spark, f"{landing_dir}/{start}-{interval_us}")
        if not folder.names("_SUCCESS"):
            bounds = (
                timestamp_micros(lit(ts)) for ts in (start, start + interval_us - 1)
            )
            batch_df = feed_df.where(col("received_at").between(*bounds))
            batch_df.write.mode("append").parquet(folder.path)
        writer = writer or job(read_feed_stream(spark, f"{landing_dir}/*"), warehouse)
        writer.trigger(availableNow=True).start().awaitTermination()
