"""Parquet tables that hold one row per key and take batches of changes.

Layout of a table folder::

    data/<id>/bucket=N/      rows whose key hashes to bucket N, as one merge wrote them
    versions/NNNNNNNN/       the bucket folders that make up this version

A merge rewrites only the buckets that its batch touches and then writes the
list of the next version.  Readers take the last version whose list is
complete, so a merge that fails, or one that is still running, changes nothing
for them.  Folders of earlier versions are left for whoever manages the
storage to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.sources.fs import children, exists


class Version(NamedTuple):
    number: int
    buckets: int
    folders: dict[int, str]
    batch: int | None


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The last complete version of a table, or None before the first merge."""
    complete = [n for n in children(spark, f"{path}/versions") if exists(spark, f"{path}/versions/{n}/_SUCCESS")]
    if not complete:
        return None
    # One row per bucket.
    rows = spark.read.parquet(f"{path}/versions/{max(complete)}").collect()
    return Version(int(max(complete)), rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows}, rows[0]["batch"])


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the last complete version, one per key; None before the first merge."""
    version = current_version(spark, path)
    return spark.read.parquet(*[f"{path}/{folder}" for folder in version.folders.values()]) if version else None


def merge_keyed(rows: DataFrame, path: str, key: str, merged: Mapping[str, Column], batch: int | None = None, buckets: int = 64) -> None:
    """Merge ``rows`` into the table by ``key``.

    ``merged`` names the other columns and the aggregates that give them from
    all rows of a key, stored and new.  They must not depend on the rows'
    order or on how often a row is merged, so a batch that is merged again
    changes nothing.  If batches are numbered, ``batch`` skips those up to the
    last one merged.

    A bucket is rewritten by one task, so choose ``buckets`` such that one
    fits there.  A larger number than before splits the whole table anew.  A
    null key is a key like any other; an empty batch makes no new version.
    """
    spark = rows.sparkSession
    version = current_version(spark, path)
    if version and batch is not None and version.batch is not None and batch <= version.batch:
        return
    count = max(buckets, version.buckets) if version else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    aggregates = [c.alias(n) for n, c in merged.items()]
    # Rows of one key are combined before they are shuffled, however many the batch has.
    new = rows.groupBy(key).agg(*aggregates)
    if version:
        stay = {}
        if count == version.buckets:
            touched = {r[0] for r in rows.select(bucket).distinct().collect()}
            stay = {b: folder for b, folder in version.folders.items() if b not in touched}
        old = [f"{path}/{folder}" for b, folder in version.folders.items() if b not in stay]
        if old:
            new = new.unionByName(spark.read.parquet(*old).select(*new.columns))
    else:
        stay = {}
    data = f"data/{uuid.uuid4().hex}"
    together = new.withColumn("bucket", bucket).repartition(count, "bucket").groupBy("bucket", key).agg(*aggregates)
    together.write.partitionBy("bucket").parquet(f"{path}/{data}")
    written = {int(n.partition("=")[2]): f"{data}/{n}" for n in children(spark, f"{path}/{data}") if n.startswith("bucket=")}
    if not written:
        return
    entries = [(b, folder, count, batch) for b, folder in sorted((stay | written).items())]
    listed = spark.createDataFrame(entries, "bucket int, folder string, buckets int, batch long").coalesce(1)
    # Fails if another merge has made this version in the meantime.
    listed.write.mode("error").parquet(f"{path}/versions/{version.number + 1 if version else 1:08d}")
