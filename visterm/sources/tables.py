"""Reading the catalogue of tables this library works on.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMAGE_TABLES = (
    "image_files",
    "images",
    "categories",
    "annotations",
    "descriptors",
    "visual_words",
    "cluster_snapshots",
    "search_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = IMAGE_TABLES) -> list[str]:
    """Expose the tables of a folder to SQL as temporary views named after them."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)
