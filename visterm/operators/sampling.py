"""Repeatable random draws over points.

Every point gets a uniform number from a hash of (seed, round, point key), so
a draw depends only on the data and the seed, never on partitioning or task
order.  Uniform samples are the points with the smallest numbers; a weighted
draw takes the smallest ``-ln(u) / w`` (Efraimidis and Spirakis, 2006), which
picks each point with probability ``w / sum(w)`` in one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(seed: int | Column, round_no: int, *key: str) -> Column:
    """A number in (0, 1) from the top 53 bits of a 64-bit hash of seed, round and key."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(seed_col.cast("long"), F.lit(int(round_no)), *[F.col(k) for k in key])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def take_uniform(points: DataFrame, n: int, seed: int, key: list[str], round_no: int = 0) -> DataFrame:
    """Exactly ``min(n, count)`` points, each n-subset equally likely.

    Planned as a per-partition top-n followed by one merge of at most n rows
    per partition, so ``n`` must stay a sample size, not a table size.
    """
    return points.withColumn("_u", uniform(seed, round_no, *key)).orderBy("_u", *key).limit(n).drop("_u")


def weighted_pick(
    points: DataFrame,
    weight: str,
    seed: int | Column,
    key: list[str],
    round_no: int = 0,
    by: list[str] | None = None,
) -> DataFrame:
    """One point drawn with probability proportional to ``weight`` (per ``by`` group when given).

    Points of weight 0 are never drawn, and no row comes back when all are 0.
    ``min_by`` is a partial aggregate: each task keeps one candidate per
    group, so a draw costs one pass and a shuffle of one row per task.
    """
    by = by or []
    race = -F.log(uniform(seed, round_no, *key)) / F.col(weight)
    cols = [c for c in points.columns if c not in by]
    best = F.min_by(F.struct(*cols), race).alias("best")
    picked = points.where(F.col(weight) > 0).groupBy(*by).agg(best)
    return picked.where(F.col("best").isNotNull()).select(*by, "best.*")
