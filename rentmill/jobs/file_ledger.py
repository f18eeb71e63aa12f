"""Append each delivered file to Bronze exactly once, even across redeliveries and restarts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rentmill.jobs.file_loads import get_common_target, store_deliveries
from rentmill.operators.joins import join_on
from rentmill.settings import DatasetSpec, Run
from rentmill.sources.deliveries import SplitFiles
from rentmill.sources.warehouse import Batch, Warehouse
from rentmill.workspace import snapshot_with_metrics, releasing_snapshots

FILE_KEY_COLUMNS = ("file_id", "dataset", "digest", "received_at")


class IncrementalLoader:
    """Loads files that are not yet recorded in the ledger of processed files.

    A run makes three writes: the load decisions for new files, their rows, and the ledger entry.
    A failure before the Bronze write has no effect. After a later failure, the next run detects
    that Bronze is one batch ahead of the ledger and commits the saved decisions first.
    """

    def __init__(self, warehouse: Warehouse, specs: Sequence[DatasetSpec]) -> None:
        self.specs = specs
        self.bronze = get_common_target(warehouse, specs)
        self.decisions = warehouse.table("bronze", "latest_file_decisions")
        self.ledger = warehouse.table("bronze", "finished_files")

    def load(self, files_df: DataFrame, run: Run) -> None:
        """Load all unprocessed files and record them in the ledger."""
        self.write_rows(files_df, run)
        self.record_written()

    def write_rows(self, files_df: DataFrame, run: Run) -> None:
        """Classify the unprocessed files and append the rows of accepted files to Bronze."""
        self.record_written()
        with releasing_snapshots(files_df.sparkSession):
            pending_df = (
                self._unfinished(files_df) if self.ledger.exists() else files_df
            )
            if pending_df is None:
                return
            hashed_df = pending_df.withColumn("digest", sha2("file_bytes", 256))
            split = SplitFiles.of(hashed_df, self.specs)
            self.decisions.replace(
                self._decide(split.files.select(*FILE_KEY_COLUMNS, "loadable"))
            )
            accepted_df = self.decisions.read().where(col("outcome") == "loaded")
            accepted_files = SplitFiles(
                split.chunks.join(accepted_df, "file_id", "left_semi")
            )
            write_fn = partial(self.bronze.append, batch=self._next_entry())
            store_deliveries(accepted_files, self.specs, run, write_fn)

    def record_written(self) -> None:
        """Add ledger entries for files that were written to Bronze but not yet recorded."""
        if self.bronze.holds(self._next_entry()):
            self.ledger.append(self.decisions.read())

    def report(self) -> DataFrame:
        """Return each processed file's outcome and its row counts in Bronze."""
        bronze_df = self.bronze.read()
        counts_df = bronze_df.groupBy("file_id").agg(
            count("*").alias("stored_rows"),
            count_if(col("_dq_warnings") != "").alias("warned_rows"),
        )
        ledger_df = self.ledger.read().select("file_id", "outcome")
        return ledger_df.join(counts_df, "file_id", "left").fillna(
            0, ["stored_rows", "warned_rows"]
        )

    def _next_entry(self) -> Batch:
        return Batch("finished_files", self.ledger.version().number + 1)

    def _unfinished(self, df: DataFrame) -> DataFrame | None:
        """Return the files missing from the ledger, or None if there are none.

        The anti join uses only file IDs. The earliest ``received_at`` in its result then serves as
        a lower bound, so the scan can skip the contents of older files.
        """
        pending_ids_df, metrics = snapshot_with_metrics(
            df.select("file_id", "received_at").join(
                self.ledger.read(), "file_id", "left_anti"
            ),
            since=F.min(unix_micros("received_at")),
        )
        if metrics["since"] is None:
            return None
        recent_df = df.where(
            col("received_at") >= timestamp_micros(lit(metrics["since"]))
        )
        return recent_df.join(pending_ids_df, "file_id", "left_semi")

    def _decide(self, pending_df: DataFrame) -> DataFrame:
        """Assign each file an ``outcome``: ``duplicate``, ``loaded`` or ``rejected``.

        Among files with the same dataset and content, the original is an already processed file,
        or else the earliest received. File contents are never shuffled: duplicates are resolved
        with a single min aggregate per digest.
        """
        keys_df = pending_df.select(*FILE_KEY_COLUMNS, lit(True).alias("is_pending"))
        if self.ledger.exists():
            keys_df = keys_df.union(
                self.ledger.read().select(*FILE_KEY_COLUMNS, lit(False))
            )
        first_file_id = F.min(struct("is_pending", "received_at", "file_id"))["file_id"]
        originals_df = keys_df.groupBy("dataset", "digest").agg(
            first_file_id.alias("original")
        )
        is_dup = col("digest").isNotNull() & (col("file_id") != col("original"))
        outcome = (
            when(is_dup, "duplicate")
            .when(col("loadable"), "loaded")
            .otherwise("rejected")
        )
        joined_df = join_on(pending_df, originals_df, ["dataset", "digest"])
        return joined_df.select(*FILE_KEY_COLUMNS, outcome.alias("outcome"))
