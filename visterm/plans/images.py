"""Image jobs: decoding to gray, quarantining bad files, extracting descriptors, searching by image.

Rows are whole images, so Arrow batches are kept small while these jobs run
(``IMAGE_BATCH_ROWS`` rows per batch).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.operators.assign import assign_to_codebook
from visterm.operators.descriptors import explode_descriptors
from visterm.operators.images import decode_images, extract_descriptors
from visterm.operators.search import rank_clusters, word_counts
from visterm.plans.common import codebook_words, output_dir
from visterm.sources.images import latest_versions
from visterm.sources.snapshots import codebook_at
from visterm.sources.tables import read_table

IMAGE_BATCH_ROWS = 64
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = IMAGE_BATCH_ROWS):
    old = spark.conf.get(_BATCH_CONF, None)
    spark.conf.set(_BATCH_CONF, str(rows))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_BATCH_CONF)
        else:
            spark.conf.set(_BATCH_CONF, old)


def archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each path's latest version: ``path, length, content``, spread for CPU-bound work.

    Decoding and extraction cost CPU per image, not per byte, so partitions
    are sized by count: the files are hash-partitioned by path into a fixed
    number of partitions, which AQE does not merge by byte size, and the
    latest-version aggregate reuses that partitioning (one shuffle).
    """
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    files = read_table(spark, tables_dir, "image_files").select("path", "modification_time", "length", "content")
    return latest_versions(files.repartition(parts, "path"), ["length", "content"])


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    with small_batches(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decode_gray_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gray pixel grid of every decodable archived image: ``path, width, height, pixels``."""
    decoded = decode_images(archived(spark, tables_dir)).where(F.col("reason").isNull())
    path = output_dir(spark, out_dir, "gray-images")
    return _materialise(spark, decoded.select("path", "width", "height", "pixels"), path)


def quarantine_bad_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived files that do not decode, with their size and the reason; written as a table."""
    decoded = decode_images(archived(spark, tables_dir)).where(F.col("reason").isNotNull())
    path = output_dir(spark, out_dir, "bad-images")
    return _materialise(spark, decoded.select("path", "length", "reason"), path)


def extract_image_descriptors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Descriptor sets of every decodable archived image with at least one keypoint.

    Writes ``descriptors/`` (``file_name, features``) and ``skipped/``
    (``file_name, reason``) under the output folder; returns the descriptors.
    """
    base = output_dir(spark, out_dir, "extracted")
    files = archived(spark, tables_dir).select(F.col("path").alias("file_name"), "content")
    extracted = extract_descriptors(files)
    _materialise(spark, extracted, f"{base}/all")
    everything = spark.read.parquet(f"{base}/all")
    everything.where(F.col("reason").isNotNull()).select("file_name", "reason").write.mode("overwrite").parquet(
        f"{base}/skipped"
    )
    good = everything.where(F.col("reason").isNull()).select("file_name", "features")
    good.write.mode("overwrite").parquet(f"{base}/descriptors")
    return spark.read.parquet(f"{base}/descriptors")


def search_query_image(
    spark: SparkSession,
    tables_dir: str,
    query_path: str | None = None,
    codebook: str = "vw-k100",
    prefix: str = "file:/mnt/share/corpus/val/",
    fit_dir: str | None = None,
    iteration: int | None = None,
) -> DataFrame:
    """Extract one query image's descriptors on an executor and rank the words they fall into.

    Without ``query_path`` the query is the first file under ``prefix`` (its
    latest version).  The words are the stored codebook ``codebook``, or, with
    ``fit_dir``, one iteration of a fit written by the training jobs (its last
    complete one by default).  An image that does not decode or has no
    keypoints gives no rows.
    """
    latest = archived(spark, tables_dir)
    if query_path is None:
        first = latest.where(F.col("path").startswith(prefix)).agg(F.min("path")).first()[0]
        query_path = first
    one = latest.where(F.col("path") == F.lit(query_path)).select(F.col("path").alias("file_name"), "content")
    described = extract_descriptors(one).where(F.col("reason").isNull()).select("file_name", "features")
    words = codebook_at(spark, fit_dir, iteration) if fit_dir else codebook_words(spark, tables_dir, codebook)
    assigned = assign_to_codebook(spark, explode_descriptors(described), words)
    return rank_clusters(word_counts(assigned, []), []).select("cluster_id", "n", "rank")
