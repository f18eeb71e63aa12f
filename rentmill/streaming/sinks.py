"""Sinks that write micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from rentmill.operators.grouping import get_latest_rows
from rentmill.sources.warehouse import COMPACTION_FAN_IN, Batch, Table

NUM_BUCKETS = 4096


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    Upserts only append, so their cost scales with the batch rather than the table. Reads return the
    latest row per key by ``newest_by``, breaking ties by the most recent write. Appends of similar
    age are compacted and deduplicated, ``merge_width`` at a time.

    If ``bucket_by`` is set, rows are stored sorted by that column's hash bucket for faster lookups.
    """

    table: Table
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    bucket_by: str | None = None
    merge_width: int = COMPACTION_FAN_IN

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` as candidate versions of their keys, then compact if needed."""
        write_version = lit(self.table.version().number + 1).cast("bigint")
        self.table.append(
            self._arranged(rows.withColumn("_written_in", write_version)), batch
        )
        self.table.merge_small_appends(
            lambda df: self._arranged(self._winners(df)), self.merge_width
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._winners(self.table.read()).drop("_written_in", "_bucket")

    def offered_near(self, rows: DataFrame) -> DataFrame:
        """Read only the stored rows in the same buckets as ``rows``, including superseded ones."""
        bucket_ids = [
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]
        return self.table.read().where(col("_bucket").isin(bucket_ids))

    def _bucket(self) -> Column:
        return pmod(F.hash(self.bucket_by), lit(NUM_BUCKETS))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.bucket_by is None:
            return rows
        bucketed_df = rows.withColumn("_bucket", self._bucket())
        return bucketed_df.hint("rebalance", col("_bucket")).sortWithinPartitions(
            "_bucket"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self.keys, [*self.newest_by, "_written_in"])


def append_batch(table: Table, rows: DataFrame, batch: Batch) -> None:
    """Append a micro-batch, then compact to keep a long-running stream's directory count low."""
    table.append(rows, batch)
    table.merge_small_appends()


def write_batches(
    stream_df: DataFrame,
    table: Table,
    write_fn: Callable[[DataFrame, Batch], object] | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``table``, or passes it to ``write_fn``.

    Spark retries an interrupted micro-batch on restart. To stay idempotent, ``write_fn`` must pass
    its ``Batch`` to each table, which skips batches already committed, and must write to ``table``
    last. The checkpoint is stored under the path of ``table``.
    """
    write_fn = write_fn or partial(append_batch, table)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(query_id, batch_id)
        if table.holds(batch):
            # The batch is already committed, but stateful operators must run to save their state.
            rows.write.format("noop").mode("append").save()
        else:
            write_fn(rows, batch)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")
