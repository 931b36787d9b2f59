"""Global positions in a total order, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visterm.session import checkpoint_root


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, each row's 0-based position in the total order ``order``.

    Rows are range-partitioned and sorted, then numbered within their
    partition; only one count per partition is summed in one place.  The
    order must be total for the ranks to be the same in every run.
    """
    checkpoint_root(df.sparkSession)
    row = F.monotonically_increasing_id()
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.shiftrightunsigned(row, 33))
        .withColumn("_row", row.bitwiseAND((1 << 33) - 1))
        .checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    return placed.join(offsets, "_part").withColumn("rank", F.col("_offset") + F.col("_row")).drop("_part", "_row", "_offset")
