"""Mixing sources to target weights by systematic sampling.

Each source gets a target size from its weight; a document's expected number
of copies is target over source size.  Documents of a source are put in order
of size, their expected copies are summed up along that order, and a document
is emitted once for every whole number its stretch of the sum crosses, after
one random offset per source.  A source's taken size then differs from its
target by little more than one document, however the sizes are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visterm.llm.frames import saved, with_small
from visterm.operators.ranks import ranked

#: Expected copies are counted in whole units of this fraction, so that sums do not depend on their order.
UNITS = 10**9


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets of every source from ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times the sum of all sizes.  A target stops at ``most``
    times its source's size; what lies above is shared again by weight until
    none is above.  Then the targets are ``least(most * size, level * weight)``
    for one common level, which the running sums over the sources by falling
    weight per size give directly.
    """
    # One row per source from here on: the windows without keys hold no more than that.
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("_level", level)
    # Levels rise until the first source that stays below its limit, and fall after it.
    common = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("limit"), F.col("_level"))).over(everything)
    return levelled.withColumn(
        "target", F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))
    ).select("source", "source_size", "target")


def copies_to_take(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Takes ``doc_id``, ``text`` and ``source``; ``size`` counts words.  All
    rows are returned, also those taken 0 times.  A null text has size 0, and
    null sources form one source.  Rows that repeat an id are drawn one by
    one.  The draw depends only on ``seed`` and the rows, so reruns agree.
    An empty table gives an empty result.
    """
    sized = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sources, **targets).withColumn(
        "expected", F.coalesce(F.round(UNITS * F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    )
    placed = ranked(sized, F.asc_nulls_last("source"), F.asc("size"), F.asc_nulls_last("doc_id"))
    # Within a source all documents expect equally many copies, so the running sum is a multiple of the rank.
    starts = placed.groupBy("source").agg(F.min("rank").alias("start")).withColumnRenamed("source", "_start_source")
    side = sources.join(starts, F.col("source").eqNullSafe(F.col("_start_source"))).drop("_start_source").withColumnRenamed("source", "_source")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNITS))
    place = (F.col("rank") - F.col("start")).cast("decimal(38,0)")

    def crossed(n: Column) -> Column:
        return F.floor((n * F.col("expected") + offset) / UNITS).cast("long")

    return with_small(placed, side, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (crossed(place + 1) - crossed(place)).alias("copies")
    )


def take_mix(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """The mix itself: every document as often as ``copies_to_take`` says, with all its columns.

    Rows that repeat an id are taken equally often, the mean of their draws rounded.
    """
    drawn = (
        copies_to_take(docs.select("doc_id", "text", "source"), seed, **targets)
        .groupBy("doc_id").agg(F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    met = rows.join(drawn.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id")))
    return met.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
