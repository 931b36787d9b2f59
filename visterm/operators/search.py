"""Ranking the visual words that query descriptors fall into."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def word_counts(assigned: DataFrame, group_cols: list[str]) -> DataFrame:
    """Descriptors per (group, cluster); clusters with no hit are absent.

    A hash aggregate with a partial step: only one row per group and cluster
    leaves each task.
    """
    return assigned.groupBy(*group_cols, "cluster_id").agg(F.count(F.lit(1)).alias("n"))


def rank_clusters(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rank by count descending, then cluster id ascending, from 1, with no limit.

    Each window partition holds at most one row per visual word of a query.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("n").desc(), F.col("cluster_id").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def result_lines(ranked: DataFrame) -> DataFrame:
    """Text form of a ranked row: '(cluster_id, n)'."""
    return ranked.select("rank", F.format_string("(%d, %d)", "cluster_id", "n").alias("line"))
