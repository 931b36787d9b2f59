"""Plain-text sources and sinks: ordered result files and vector text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_single_text_file(df: DataFrame, path: str, order_by: str, column: str) -> None:
    """Write ``column`` as the lines of exactly one file, ordered by ``order_by``.

    Meant for small results (a ranked list of visual words): the rows move to
    one task, which writes one part file.  An earlier output is replaced.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(order_by)
        .select(F.col(column).cast("string").alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def read_single_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a one-file text output with their 1-based line number."""
    lines = spark.read.text(path).coalesce(1)
    return lines.select((F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), F.col("value").alias("line"))


def write_vector_lines(df: DataFrame, path: str, id_col: str = "id", vector_col: str = "vector") -> None:
    """Write ``id v1 v2 ...`` lines, single-space separated.

    Doubles are printed with Spark's shortest round-tripping form, so parsing
    a line gives back the same values.
    """
    text = F.concat_ws(
        " ", F.col(id_col).cast("string"), F.array_join(F.transform(vector_col, lambda x: x.cast("string")), " ")
    )
    df.select(text.alias("value")).write.mode("overwrite").text(path)


def parse_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``id v1 v2 ...`` lines: the id is read as a number and truncated to an integer."""
    fields = F.split(F.trim(F.col("value")), " +")
    return spark.read.text(path).where(F.length(F.trim("value")) > 0).select(
        fields.getItem(0).cast("double").cast("long").alias("id"),
        F.transform(F.slice(fields, 2, F.size(fields) - 1), lambda x: x.cast("double")).alias("vector"),
    )
