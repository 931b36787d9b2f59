"""Continuous versions of ingest, search and labelling.

Each job reads a table folder as a file stream and processes micro-batches
with ``foreachBatch``.  Images, histograms and label lists are merged into
tables of one row per key, which skip an epoch they hold already.  Answers are
written as one partition per batch (``batch_id=<epoch>``) with dynamic
partition overwrite, so when Spark replays an epoch after a failure the replay
replaces exactly what the first attempt wrote: no answer is lost or repeated.  Offsets (and, where a job keeps one,
the de-duplication state) live in the checkpoint folder, so a restart resumes
where the last committed epoch ended.  A batch takes all files that have
arrived, up to a bound, so catching up doesn't take one batch per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.operators.assign import assign_points, collect_codebooks
from visterm.operators.descriptors import distinct_descriptor_sets, explode_descriptors
from visterm.operators.labels import distinct_image_categories, distinct_images
from visterm.plans.search import answer_requests_from_points
from visterm.plans.words import histograms
from visterm.sources.fs import exists, hadoop_path, is_dir
from visterm.sources.images import merge_into_archive
from visterm.sources.keyed_table import merge_keyed, read_keyed
from visterm.sources.tables import read_table, table_path

BATCH_COL = "batch_id"


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int) -> DataFrame:
    """Stream a table in file order.  A table stored as one file is streamed from its folder,
    filtered to that file name, since the file source watches folders."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    p, _ = hadoop_path(spark, path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def write_batch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch as partition ``batch_id=epoch``, replacing an earlier attempt."""
    (
        df.withColumn(BATCH_COL, F.lit(int(epoch)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


# -- search requests ---------------------------------------------------------


POINT_BUCKETS = 256


def bucket_of(col: str, buckets: int = POINT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_bucketed_points(points: DataFrame, path: str, buckets: int = POINT_BUCKETS) -> None:
    """Store points partitioned by a hash bucket of the file name, so lookups by file read few folders.

    Each bucket is written by one task (one file per bucket).  A bucket holds
    about 1/``buckets`` of the files, and one file's points come from a
    single descriptor set, so no key can overload a bucket.
    """
    bucketed = points.withColumn("bucket", bucket_of("file_name", buckets))
    bucketed.repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def points_for_files(spark: SparkSession, path: str, files: DataFrame, buckets: int = POINT_BUCKETS) -> DataFrame:
    """Points of the files named in ``files`` (column ``file_name``), reading only their buckets."""
    wanted = [r[0] for r in files.select(bucket_of("file_name", buckets)).distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("bucket").isin(wanted))
    return stored.join(files.distinct(), "file_name", "left_semi").select("file_name", "pos", "vector")


def search_request_stream(
    spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Answer requests as they arrive; a request id is answered once across restarts.

    Re-deliveries are dropped by streaming de-duplication on ``request_id``,
    whose state is kept in the checkpoint.  No watermark is set, so late
    requests are answered, never dropped.  The static descriptors are
    de-duplicated and flattened once, stored in file-name buckets next to the
    results, and each micro-batch reads only the buckets of the images it asks
    about.
    """
    points_path = f"{out_dir}_points"
    sets = distinct_descriptor_sets(read_table(spark, tables_dir, "descriptors"))
    write_bucketed_points(explode_descriptors(sets), points_path)
    words = read_table(spark, tables_dir, "visual_words").select("codebook", "cluster_id", "centroid")
    stream = _stream(spark, tables_dir, "search_requests", files_per_trigger).dropDuplicates(["request_id"])

    def process(batch: DataFrame, epoch: int) -> None:
        files = batch.select(F.col("image_path").alias("file_name"))
        pts = points_for_files(spark, points_path, files)
        write_batch(answer_requests_from_points(spark, batch, pts, words), out_dir, epoch)

    run_until_caught_up(stream, process, checkpoint)
    log = _log(spark, out_dir)
    if log is None:
        return spark.createDataFrame([], "request_id bigint, cluster_id bigint, n bigint, rank int")
    return log.select("request_id", "cluster_id", "n", "rank")


# -- image ingest ------------------------------------------------------------


def stream_image_ingest(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, files_per_trigger: int = 1000) -> DataFrame:
    """Merge image files into the archive table as they arrive; never decodes."""
    stream = _stream(spark, tables_dir, "image_files", files_per_trigger)
    run_until_caught_up(stream, lambda batch, epoch: merge_into_archive(batch, out_dir, int(epoch)), checkpoint)
    archive = read_keyed(spark, out_dir)
    if archive is None:
        return spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary")
    return archive.select("path", "modification_time", "length", "content")


# -- word histograms ---------------------------------------------------------


def stream_word_histograms(
    spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, codebook: str = "vw-k8", files_per_trigger: int = 1000
) -> DataFrame:
    """Histograms of descriptor sets as they arrive, merged into a table by file name.

    The codebook is collected (size-checked) once, before the stream starts.
    A set that arrives again brings the same histogram, so either may stay.
    """
    words = read_table(spark, tables_dir, "visual_words").where(F.col("codebook") == codebook)
    books = collect_codebooks(spark, words.select("cluster_id", "centroid"))
    ids = [int(x) for x in books[None].ids] if None in books else []
    stream = _stream(spark, tables_dir, "descriptors", files_per_trigger)
    merged = {"counts": F.max("counts"), "total": F.max("total")}

    def process(batch: DataFrame, epoch: int) -> None:
        pts = explode_descriptors(distinct_descriptor_sets(batch))
        found = histograms(assign_points(spark, pts, books), ids).persist()
        merge_keyed(found, out_dir, "file_name", merged, int(epoch))
        found.unpersist()

    run_until_caught_up(stream, process, checkpoint)
    table = read_keyed(spark, out_dir)
    if table is None:
        return spark.createDataFrame([], "file_name string, counts array<bigint>, total bigint")
    return table.select("file_name", "counts", "total")


# -- label lists -------------------------------------------------------------


def stream_label_lists(
    spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Keep per-image super-category lists current as annotations arrive.

    Annotations are joined to the static category and image tables as they
    stream in, and merged into a table of one row per image file.  A row holds
    the file's distinct (category, image) facts, at most one per category and
    image record, so a repeated annotation, whenever it arrives, changes
    nothing.  The lists are read from these facts.
    """
    categories = read_table(spark, tables_dir, "categories").select("category_id", "super_category")
    images = distinct_images(read_table(spark, tables_dir, "images"), ("image_id", "file_name")).withColumnRenamed(
        "file_name", "image_path"
    )
    stream = _stream(spark, tables_dir, "annotations", files_per_trigger).select("image_id", "category_id")
    merged = {"facts": F.sort_array(F.array_distinct(F.flatten(F.collect_list("facts"))))}

    def process(batch: DataFrame, epoch: int) -> None:
        pairs = distinct_image_categories(batch).join(categories, "category_id").join(images, "image_id")
        found = pairs.select("image_path", F.array(F.struct("category_id", "image_id", "super_category")).alias("facts")).persist()
        merge_keyed(found, out_dir, "image_path", merged, int(epoch))
        found.unpersist()

    run_until_caught_up(stream, process, checkpoint)
    table = read_keyed(spark, out_dir)
    if table is None:
        return spark.createDataFrame([], "image_path string, super_category string")
    return table.select("image_path", F.array_join("facts.super_category", ",").alias("super_category"))
