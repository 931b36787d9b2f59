"""Stored k-means iteration snapshots and the reports built on them.

A snapshot row is one cluster of one iteration of one fit: its updated
centroid, the file name of every member descriptor (so names repeat), and
the iteration's loss -- the summed squared movement of all centroids, not a
within-cluster error.  Members are those assigned to the previous centroids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visterm.functions.vectors import file_basename, iteration_number, series_label, squared_distance


def typed_history(snapshots: DataFrame) -> DataFrame:
    """``fit, iteration, cluster_id, centroid, loss, cluster_size, images`` with typed columns.

    Size counts member descriptors, repeats included, not distinct images.
    """
    return snapshots.select(
        "fit",
        iteration_number("iteration_dir").alias("iteration"),
        "cluster_id",
        "centroid",
        F.col("loss").cast("double").alias("loss"),
        F.size("images").cast("long").alias("cluster_size"),
        "images",
    )


def membership_long(history: DataFrame) -> DataFrame:
    """Inverted index ``fit, iteration, cluster_id, file_name, n``: member lists as counted rows."""
    exploded = history.select("fit", "iteration", "cluster_id", F.explode("images").alias("file_name"))
    return exploded.groupBy("fit", "iteration", "cluster_id", "file_name").agg(F.count(F.lit(1)).alias("n"))


def convergence_summary(history: DataFrame) -> DataFrame:
    """Per fit: iterations run, last iteration, its loss, whether it converged, clusters seen."""
    return history.groupBy("fit").agg(
        F.countDistinct("iteration").cast("int").alias("iterations"),
        F.max("iteration").cast("int").alias("last_iteration"),
        F.max_by("loss", "iteration").alias("final_loss"),
        F.countDistinct("cluster_id").cast("int").alias("clusters"),
    ).select(
        "fit",
        "iterations",
        "last_iteration",
        "final_loss",
        (F.col("final_loss") == F.lit(0.0)).alias("converged"),
        "clusters",
    )


def centroid_shift(history: DataFrame) -> DataFrame:
    """Squared movement of each cluster's centroid from iteration t - 1 to t."""
    cur = history.select("fit", "iteration", "cluster_id", F.col("centroid").alias("c1"))
    prev = history.select(
        "fit", (F.col("iteration") + 1).alias("iteration"), "cluster_id", F.col("centroid").alias("c0")
    )
    return cur.join(prev, ["fit", "iteration", "cluster_id"]).select(
        "fit", "iteration", "cluster_id", squared_distance("c1", "c0").alias("shift2")
    )


def image_label_occurrences(facts: DataFrame) -> DataFrame:
    """``image_path, label, m``: how often each super-category occurs among an image file's facts."""
    return facts.groupBy("image_path", F.col("super_category").alias("label")).agg(F.count(F.lit(1)).alias("m"))


def listed_label_occurrences(lists: DataFrame) -> DataFrame:
    """As :func:`image_label_occurrences`, from stored lists ``image_path, super_category`` of comma-joined labels."""
    labels = lists.select("image_path", F.explode(F.split("super_category", ",")).alias("label"))
    return labels.groupBy("image_path", "label").agg(F.count(F.lit(1)).alias("m"))


def member_label_counts(members: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Label occurrences ``n`` over counted members: the columns before ``file_name, n``, and ``label``.

    Members are matched by base name to image files.  Entries are counted per
    distinct name first, so the join sees each (cluster, image) once.
    """
    keys = [c for c in members.columns if c not in ("file_name", "n")]
    named = members.withColumn("image_path", file_basename("file_name")).groupBy(*keys, "image_path").agg(F.sum("n").alias("n"))
    return named.join(occurrences, "image_path").groupBy(*keys, "label").agg(F.sum(F.col("n") * F.col("m")).cast("long").alias("n"))


def cluster_label_counts(history: DataFrame, facts: DataFrame) -> DataFrame:
    """``fit, iteration, cluster_id, label, n``: label occurrences over a cluster's member entries."""
    return member_label_counts(membership_long(history), image_label_occurrences(facts))


def cluster_purity(history: DataFrame, label_counts: DataFrame) -> DataFrame:
    """History rows with ``cluster_purity`` = label occurrences / (size x distinct labels).

    This is the mean over labels of count / size, with repeats counted, so it
    can exceed 1; it is null when no member has a label.  Clusters are told
    apart by ``label_counts``' columns other than ``label`` and ``n``.
    """
    keys = [c for c in label_counts.columns if c not in ("label", "n")]
    per_cluster = label_counts.groupBy(*keys).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_labels")
    )
    purity = F.try_divide(
        F.col("occurrences").cast("double"), (F.col("cluster_size") * F.col("distinct_labels")).cast("double")
    )
    return history.join(per_cluster, keys, "left").withColumn("cluster_purity", purity)


def chart_series(df: DataFrame, value: str, alias: str | None = None) -> DataFrame:
    """``fit, series, iteration, value`` ordered by fit, series and iteration."""
    return df.select(
        "fit", series_label("cluster_id").alias("series"), "iteration", F.col(value).alias(alias or value)
    ).orderBy("fit", "series", "iteration")


def distinct_frames(history: DataFrame) -> DataFrame:
    """Per fit, its distinct iterations (axis 'iteration') and cluster ids (axis 'cluster')."""
    its = history.select("fit", F.lit("iteration").alias("axis"), F.col("iteration").cast("long").alias("value"))
    cls = history.select("fit", F.lit("cluster").alias("axis"), F.col("cluster_id").cast("long").alias("value"))
    return its.distinct().unionByName(cls.distinct())


def trajectory_frames(visual: DataFrame) -> DataFrame:
    """Each fit's full iteration x cluster grid of the visual report; missing pairs are null.

    The grid is per fit: iterations of the fit times cluster ids of the fit,
    joined on ``fit``; both sides hold one row per value, not per member.
    """
    its = visual.select("fit", "iteration").distinct()
    cls = visual.select("fit", "cluster_id").distinct()
    grid = its.join(cls, "fit")
    return grid.join(visual, ["fit", "iteration", "cluster_id"], "left").select(
        "fit", "iteration", "cluster_id", "component1", "component2", "cluster_size"
    )


def axis_bounds(visual: DataFrame, pad: float = 30.0) -> DataFrame:
    """Per fit, the padded ranges of both projected components over all iterations."""
    return visual.groupBy("fit").agg(
        (F.min("component1") - pad).alias("x_min"),
        (F.max("component1") + pad).alias("x_max"),
        (F.min("component2") - pad).alias("y_min"),
        (F.max("component2") + pad).alias("y_max"),
    )
