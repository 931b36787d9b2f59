"""Streaming jobs over a tables folder, each run until it has caught up with its input.

Without folders given, each run takes fresh output and checkpoint folders
in shared storage; give the same folders again to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visterm.plans.common import output_dir
from visterm.streaming import jobs


def _dirs(spark: SparkSession, out_dir: str | None, checkpoint: str | None, name: str) -> tuple[str, str]:
    base = output_dir(spark, out_dir, name)
    return base + "/results", checkpoint or base + "/_checkpoint"


def search_request_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, checkpoint: str | None = None, files_per_trigger: int = 1000
) -> DataFrame:
    out, ckpt = _dirs(spark, out_dir, checkpoint, "request-stream")
    return jobs.search_request_stream(spark, tables_dir, out, ckpt, files_per_trigger=files_per_trigger)


def stream_image_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, checkpoint: str | None = None, files_per_trigger: int = 1000
) -> DataFrame:
    out, ckpt = _dirs(spark, out_dir, checkpoint, "image-ingest")
    return jobs.stream_image_ingest(spark, tables_dir, out, ckpt, files_per_trigger=files_per_trigger)


def stream_word_histograms(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, checkpoint: str | None = None, files_per_trigger: int = 1000
) -> DataFrame:
    out, ckpt = _dirs(spark, out_dir, checkpoint, "histogram-stream")
    return jobs.stream_word_histograms(spark, tables_dir, out, ckpt, files_per_trigger=files_per_trigger)


def stream_label_lists(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, checkpoint: str | None = None, files_per_trigger: int = 1000
) -> DataFrame:
    out, ckpt = _dirs(spark, out_dir, checkpoint, "label-stream")
    return jobs.stream_label_lists(spark, tables_dir, out, ckpt, files_per_trigger=files_per_trigger)


# Latest version of each path over the whole stream.
STREAM_IMAGE_INGEST_SQL = """
SELECT path, max(modification_time) AS modification_time, arg_max(length, modification_time) AS length,
       arg_max(content, modification_time) AS content
FROM image_files GROUP BY path
"""
