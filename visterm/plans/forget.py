"""Taking deleted images out of everything that was learned from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.functions.vectors import iteration_number
from visterm.operators.assign import collect_codebooks
from visterm.operators.descriptors import explode_descriptors
from visterm.operators.kmeans import fit_together
from visterm.plans.common import descriptor_sets, output_dir
from visterm.sources.tables import read_table


def forget_deleted_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_iter: int = 10) -> DataFrame:
    """Refit every stored fit without the images that are no longer in storage: ``fit, cluster_id, centroid, cluster_size``.

    Writes the descriptor table without deleted files (``descriptors/``) and
    all fits with their member lists (read as ``fits/<name>/``), which
    replace all earlier iterations there.  A fit goes on from its last
    iteration's centroids, over the remaining images that were members then.
    Clusters left without points are dropped from the result, and so is a fit
    that none of its images is left of.
    """
    base = output_dir(spark, out_dir, "without-deleted")
    present = read_table(spark, tables_dir, "image_files").select(F.col("path").alias("file_name")).distinct()
    descriptor_sets(spark, tables_dir).join(present, "file_name", "left_semi").write.mode("overwrite").parquet(f"{base}/descriptors")
    points = explode_descriptors(spark.read.parquet(f"{base}/descriptors"))

    snapshots = read_table(spark, tables_dir, "cluster_snapshots").withColumn("iteration", iteration_number("iteration_dir"))
    last = snapshots.groupBy("fit").agg(F.max("iteration").alias("iteration"))
    stored = snapshots.join(last, ["fit", "iteration"])
    books = collect_codebooks(spark, stored.select("fit", "cluster_id", "centroid"), by="fit")
    members = stored.select(F.col("fit").alias("book"), F.explode("images").alias("file_name")).distinct()
    refitted = fit_together(spark, points.join(members, "file_name"), books, f"{base}/fits", max_iter)
    rows = [
        (fit, int(i), [float(x) for x in centroid], int(n))
        for fit, res in refitted.items() for i, centroid, n in zip(res.new.ids, res.new.centroids, res.sizes) if n
    ]
    return spark.createDataFrame(rows, "fit string, cluster_id bigint, centroid array<double>, cluster_size bigint")
