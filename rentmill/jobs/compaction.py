"""Compaction of small files from daily appends into larger files partitioned by month."""

import logging
import math
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from rentmill.functions.calendar import utc_month
from rentmill.operators.bounded import collect_bounded
from rentmill.quality.checks import QualityError
from rentmill.sources.warehouse import MAX_REWRITTEN_FILES, Table, file_path

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 500_000


def compact_by_month(table: Table, max_rows: int = MAX_FILE_ROWS) -> int:
    """Compact files by month without changing any rows, and return the number of files replaced.

    A month with n rows is already compact if it has at most ``ceil(2 * n / max_rows)`` files, each
    with at most ``max_rows`` rows and no data from other months. New files are swapped in
    atomically, and only if row counts match. The old files then appear in ``Table.unused_files``.
    """
    load_month = utc_month(col("_ingested_at")).alias("load_month")
    file_stats_df = table.read().groupBy("_metadata.file_path", load_month).count()
    counts_by_file: dict[str, Counter[date]] = defaultdict(Counter)
    for uri, month, row_count in collect_bounded(
        file_stats_df, MAX_REWRITTEN_FILES, "files"
    ):
        counts_by_file[file_path(uri)][month] = row_count
    files = _find_files_to_compact(counts_by_file, max_rows)
    if not files:
        return 0
    expected = sum((counts_by_file[file] for file in files), Counter())

    def write_compacted(output_dir: str) -> None:
        df = table.read_files(files)
        # Uneven hashing can split an oversized bucket into a second file, which the per-month
        # file limit allows for.
        bucket_counts = {
            str(month): math.ceil(count / max_rows) for month, count in expected.items()
        }
        buckets_by_month = map_from_arrays(
            lit(list(bucket_counts)), lit(list(bucket_counts.values()))
        )
        num_buckets = buckets_by_month[col("load_month").cast("string")]
        bucket = pmod(xxhash64(*df.columns), num_buckets)
        repartitioned_df = df.select("*", load_month).repartition(
            sum(bucket_counts.values()), "load_month", bucket
        )
        repartitioned_df.write.option("maxRecordsPerFile", max_rows).partitionBy(
            "load_month"
        ).parquet(output_dir)

    def validate_row_counts(df: DataFrame) -> None:
        actual = dict(
            collect_bounded(df.groupBy(load_month).count(), len(expected), "months")
        )
        if actual != expected:
            raise QualityError(
                f"Compacting {table.path} gave {actual} rows, not {dict(expected)}."
            )

    table.exchange_files(files, write_compacted, validate_row_counts)
    log.info(
        "Compacted %d rows from %d files of %s.",
        expected.total(),
        len(files),
        table.path,
    )
    return len(files)


def _find_files_to_compact(
    counts_by_file: dict[str, Counter[date]], max_rows: int
) -> list[str]:
    row_counts = Counter()
    file_counts = Counter()
    months_to_compact = set()
    for rows_by_month in counts_by_file.values():
        row_counts.update(rows_by_month)
        file_counts.update(rows_by_month.keys())
        if len(rows_by_month) > 1 or rows_by_month.total() > max_rows:
            months_to_compact.update(rows_by_month)
    months_to_compact.update(
        month
        for month in row_counts
        if file_counts[month] > math.ceil(2 * row_counts[month] / max_rows)
    )
    return sorted(
        file
        for file, rows_by_month in counts_by_file.items()
        if not months_to_compact.isdisjoint(rows_by_month)
    )
