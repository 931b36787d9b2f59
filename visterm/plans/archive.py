"""Jobs over listed image files: packing, listing, counting and reconciling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.plans.common import output_dir
from visterm.sources import images as I
from visterm.sources.keyed_table import read_keyed
from visterm.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def pack_image_archive(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_partitions: int = 32
) -> DataFrame:
    """Pack each path's latest bytes into the archive table and return it.

    The number of archived files is written next to the archive, as a table
    with the suffix ``-summary``.
    """
    path = output_dir(spark, out_dir, "image-archive")
    archived = I.pack_archive(_files(spark, tables_dir), path, min_partitions)
    spark.createDataFrame([(archived,)], "images long").coalesce(1).write.mode("overwrite").parquet(f"{path}-summary")
    return I.read_archive(spark, path)


def list_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct file versions with path, time and size; the bytes are never read."""
    return (
        _files(spark, tables_dir)
        .select("path", "modification_time", "length")
        .distinct()
    )


def count_archived_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of archived paths and the bytes of their latest versions."""
    latest = I.latest_versions(_files(spark, tables_dir).select("path", "modification_time", "length"), ["length"])
    return latest.agg(
        F.count(F.lit(1)).cast("long").alias("images"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def first_matching_image(
    spark: SparkSession, tables_dir: str, prefix: str = "file:/mnt/share/corpus/val/"
) -> DataFrame:
    """The byte-wise smallest path starting with ``prefix``, at its latest version.

    The prefix filter is pushed into the Parquet scan.
    """
    files = _files(spark, tables_dir).select("path", "modification_time", "length")
    matching = files.where(F.col("path").startswith(prefix))
    latest = I.latest_versions(matching, ["modification_time", "length"])
    return latest.orderBy("path").limit(1)


def duplicate_image_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths whose latest non-empty bytes equal another path's, with their group.

    A SHA-256 digest narrows candidates, then exact bytes decide, so only
    candidate duplicates ever shuffle their content.  Group sizes come from an
    aggregate, so a very common content never gathers in one task.
    """
    latest = I.latest_versions(_files(spark, tables_dir).select("path", "modification_time", "content"), ["content"])
    nonempty = latest.where(F.length("content") > 0).withColumn("digest", F.sha2("content", 256))
    shared = nonempty.groupBy("digest").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("digest")
    candidates = nonempty.join(shared, "digest", "left_semi")
    groups = candidates.groupBy("digest", "content").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("group_size")
    ).where("group_size > 1")
    return candidates.join(groups, ["digest", "content"]).select("path", "group_path", "group_size")


def descriptor_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files never extracted (``no_descriptors``) and descriptor sets whose file is gone (``no_file``)."""
    paths = _files(spark, tables_dir).select("path").distinct()
    named = read_table(spark, tables_dir, "descriptors").select(F.col("file_name").alias("path")).distinct()
    missing = paths.join(named, "path", "left_anti").withColumn("gap", F.lit("no_descriptors"))
    gone = named.join(paths, "path", "left_anti").withColumn("gap", F.lit("no_file"))
    return missing.unionByName(gone)


def upsert_image_archive(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, days_per_merge: int = 31, buckets: int = 64
) -> DataFrame:
    """Merge the image files of each UTC day, in order, into an archive table of one row per path.

    A daily run merges the one day that is new.  Catching up merges up to
    ``days_per_merge`` days at once, which gives the same table with fewer
    rewrites.  Returns each path's latest bytes and the number of versions seen.
    """
    path = output_dir(spark, out_dir, "image-archive")
    # The UTC day from epoch microseconds, whatever the session time zone.
    day = F.floor(F.unix_micros("modification_time") / F.lit(86_400_000_000))
    files = _files(spark, tables_dir)
    days = sorted(r[0] for r in files.select(day).distinct().collect())
    for i in range(0, len(days), days_per_merge):
        first, last = days[i], days[min(i + days_per_merge, len(days)) - 1]
        # Bounds on the time itself reach the Parquet scan.
        since, until = (F.timestamp_micros(F.lit(d * 86_400_000_000)) for d in (first, last + 1))
        I.merge_into_archive(files.where((F.col("modification_time") >= since) & (F.col("modification_time") < until)), path, buckets=buckets)
    archive = read_keyed(spark, path)
    if archive is None:
        return spark.createDataFrame([], "file_name string, modification_time timestamp, content binary, versions bigint")
    return archive.select(F.col("path").alias("file_name"), "modification_time", "content", F.size("times").cast("long").alias("versions"))


# Latest version of each path (greatest time).
_LATEST_SQL = """
latest AS (
  SELECT path, arg_max(length, modification_time) AS length, arg_max(content, modification_time) AS content,
         max(modification_time) AS modification_time
  FROM image_files GROUP BY path
)"""

# Archive table: each path's latest bytes.
PACK_IMAGE_ARCHIVE_SQL = "WITH " + _LATEST_SQL + " SELECT path AS file_name, content FROM latest"

# Distinct file versions.
LIST_IMAGE_FILES_SQL = "SELECT DISTINCT path, modification_time, length FROM image_files"

# File count and bytes of the latest versions.
COUNT_ARCHIVED_IMAGES_SQL = (
    "WITH " + _LATEST_SQL + " SELECT CAST(count(*) AS BIGINT) AS images, CAST(sum(length) AS BIGINT) AS total_bytes FROM latest"
)

# First file under the default val prefix.
FIRST_MATCHING_IMAGE_SQL = (
    "WITH "
    + _LATEST_SQL
    + " SELECT path, modification_time, length FROM latest WHERE starts_with(path, 'file:/mnt/share/corpus/val/')"
    + " ORDER BY path LIMIT 1"
)

# Paths sharing byte-identical latest content.
DUPLICATE_IMAGE_CONTENT_SQL = (
    "WITH "
    + _LATEST_SQL
    + """,
g AS (SELECT content, min(path) AS group_path, count(*) AS group_size FROM latest
      WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1)
SELECT l.path, g.group_path, CAST(g.group_size AS BIGINT) AS group_size FROM latest l JOIN g ON l.content = g.content
"""
)

# Files without descriptor sets and descriptor sets without files.
DESCRIPTOR_COVERAGE_GAPS_SQL = """
SELECT DISTINCT path, 'no_descriptors' AS gap FROM image_files WHERE path NOT IN (SELECT file_name FROM descriptors)
UNION ALL
SELECT DISTINCT file_name AS path, 'no_file' AS gap FROM descriptors WHERE file_name NOT IN (SELECT path FROM image_files)
"""

# Final archive after merging every day in order.
UPSERT_IMAGE_ARCHIVE_SQL = (
    "WITH "
    + _LATEST_SQL
    + """,
v AS (SELECT path, count(DISTINCT modification_time) AS versions FROM image_files GROUP BY path)
SELECT l.path AS file_name, l.modification_time, l.content, CAST(v.versions AS BIGINT) AS versions
FROM latest l JOIN v USING (path)
"""
)
