"""Sharding along a Hilbert curve through several columns at once.

Each column is cut into equally full levels.  The levels of a row name a cell
of a grid, and the Hilbert curve passes every cell so that neighbours on the
curve are neighbours in the grid.  Equal runs of the curve become shards: each
covers a small range of every column, so file statistics can prune on any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visterm.llm.frames import saved, with_small
from visterm.operators.ranks import ranked

#: Each dimension is cut into 2 ** LEVEL_BITS levels.
LEVEL_BITS = 4


def curve_positions(dimensions: int, bits: int = LEVEL_BITS) -> list[int]:
    """Place on the Hilbert curve of every grid cell, cells numbered by their levels as digits, first dimension first."""
    side, places = 1 << bits, [0] * (1 << bits * dimensions)
    for cell in range(len(places)):
        x = [cell // side ** (dimensions - 1 - d) % side for d in range(dimensions)]
        # Undo the rotations and reflections of each scale, from the coarsest down, then read the Gray code.
        scale = side >> 1
        while scale > 1:
            for d in range(dimensions):
                if x[d] & scale:
                    x[0] ^= scale - 1
                else:
                    swap = (x[0] ^ x[d]) & (scale - 1)
                    x[0] ^= swap
                    x[d] ^= swap
            scale >>= 1
        for d in range(1, dimensions):
            x[d] ^= x[d - 1]
        flip, scale = 0, side >> 1
        while scale > 1:
            if x[-1] & scale:
                flip ^= scale - 1
            scale >>= 1
        place = 0
        for bit in reversed(range(bits)):
            for value in x:
                place = place << 1 | (value ^ flip) >> bit & 1
        places[cell] = place
    return places


def _with_place(rows: DataFrame, column: str) -> DataFrame:
    """Replace a column of names by each name's place among all distinct ones, null first."""
    names = ranked(rows.select(F.col(column).alias("name")).distinct(), F.asc_nulls_first("name")).withColumnRenamed("rank", "place")
    return with_small(rows, names, F.col(column).eqNullSafe(F.col("name"))).withColumn(column, F.col("place")).drop("name", "place")


def hilbert_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put all documents into shards of equal row counts, one apart at most, along the curve through lang, source and text length.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``.  Returns ``doc_id``,
    ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and ``slot`` (the
    place within the shard, from 0).  A null text counts as empty, and nulls
    in other columns sort lowest.  Rows that agree in everything are placed
    one after the other.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            *[F.col(c).cast("string").alias(c) for c in ("lang", "source")],
        )
    )
    rows = saved(_with_place(_with_place(rows, "lang"), "source"))
    dimensions, levels = ("lang", "source", "size"), 1 << LEVEL_BITS
    total, *cuts = rows.agg(
        F.count(F.lit(1)), *[F.percentile_approx(c, [i / levels for i in range(1, levels)]) for c in dimensions]
    ).first()
    cell = F.lit(0)
    for name, bounds in zip(dimensions, cuts):
        cell = cell * levels + sum(((F.col(name) > b).cast("int") for b in bounds or []), F.lit(0))
    curve = F.element_at(F.lit(curve_positions(len(dimensions))), cell + 1)
    placed = ranked(
        rows.select("doc_id", "size", "text_crc32", curve.alias("_curve")),
        F.col("_curve"), F.asc_nulls_first("doc_id"), F.col("text_crc32"), F.col("size"),
    )
    # Shard s holds the ranks from s * total / shards, rounded up.
    return placed.withColumn("shard", F.expr(f"int(rank * {shards} div {max(total, 1)})")).select(
        "doc_id", "size", "text_crc32", "shard", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")
    )
