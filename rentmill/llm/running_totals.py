"""Running totals over a table or group of any size, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, struct

from rentmill.workspace import snapshot


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total of each of ``amounts``, grouped by ``keys``.

    ``order_by`` must have no ties, and keys and amounts must be non-null. A plain window would send
    a whole group to one task. Instead, rows are range-partitioned and each partition is summed
    independently, so the group-wide window sees only one subtotal per partition.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = snapshot(partitioned)
    range_keys = [*keys, "_range"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(col).alias(name) for name, col in amounts.items())
    )
    offset_cols = (
        coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
        for name in amounts
    )
    offsets = subtotals.select(*range_keys, struct(*offset_cols).alias("_carried"))
    totals = {
        name: F.col("_carried")[name] + F.sum(col).over(running_window)
        for name, col in amounts.items()
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(totals)
        .select(*df.columns, *amounts)
    )
