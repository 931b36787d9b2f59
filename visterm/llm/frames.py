"""Distributed building blocks the text operators share: saved results, connected components, small side tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visterm.session import checkpoint_root, scratch_path


def saved(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder.

    Later stages then neither recompute the rows nor depend on one executor's
    disk, and values that depend on partitioning stay as they were first seen.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``saved``, but through a Parquet table, which takes less room for many rows of numbers and for lists of words."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (``a``, ``b``): one row (``node``, ``component``) per linked node.

    ``component`` is the smallest node of the component.  Alternating star
    contractions halve path lengths each round, so long chains take few
    rounds; every round is saved, and only two numbers reach the driver.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        edges = saved(_small_star(_large_star(edges)))


#: Rows of a side table up to which it is sent to every task.
SMALL_ROWS = 100_000


def with_small(df: DataFrame, side: DataFrame, on: Column) -> DataFrame:
    """Inner join with a side table that is normally small: sent to every task if its counted rows allow, else shuffled."""
    side = saved(side)
    return df.join(F.broadcast(side) if side.count() <= SMALL_ROWS else side, on)
