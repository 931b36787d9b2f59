"""Inputs shared by the jobs: valid points, codebooks and output folders."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.operators.descriptors import distinct_descriptor_sets, explode_descriptors
from visterm.session import scratch_path
from visterm.sources.tables import read_table

# DuckDB form of the valid points of a descriptors view: repeated rows once,
# one row per entry of exactly 128 non-null finite numbers, 0-based pos.
VALID_POINTS_SQL = """
sets AS (SELECT DISTINCT file_name, features FROM descriptors),
pts AS (
  SELECT file_name, CAST(i - 1 AS INTEGER) AS pos, f AS vector
  FROM (SELECT file_name, unnest(features) AS f, generate_subscripts(features, 1) AS i FROM sets)
  WHERE f IS NOT NULL AND len(f) = 128
    AND len(list_filter(f, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
)"""

# DuckDB form of the squared Euclidean distance between columns a and b.
def squared_distance_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda t: (t[1] - t[2]) * (t[1] - t[2])))"


def valid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_descriptors(distinct_descriptor_sets(read_table(spark, tables_dir, "descriptors")))


def descriptor_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_descriptor_sets(read_table(spark, tables_dir, "descriptors"))


def codebook_words(spark: SparkSession, tables_dir: str, codebook: str) -> DataFrame:
    """Rows of one stored codebook; the filter reaches the Parquet scan."""
    vw = read_table(spark, tables_dir, "visual_words")
    return vw.where(F.col("codebook") == F.lit(codebook)).select("cluster_id", "centroid")


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The folder a job writes to: the caller's, or a fresh one in shared storage."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def smallest_file_with_points(points: DataFrame) -> str | None:
    """Byte-wise smallest file name that has at least one valid point."""
    return points.agg(F.min("file_name").alias("f")).first()["f"]


def run_concurrently(*jobs: Callable[[], object]) -> list[object]:
    """Run independent Spark actions from separate threads and wait for all of them.

    Spark schedules jobs from several threads at once, so small writes that
    would leave cores idle one after another share the cluster instead.
    The first failure is raised after every job has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs)), thread_name_prefix="visterm-job") as pool:
        futures = [pool.submit(job) for job in jobs]
    return [f.result() for f in futures]
