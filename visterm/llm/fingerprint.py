"""Locality-sensitive text fingerprints: a quartile digest of hashed byte triplets.

Every run of three bytes is hashed into one of 256 buckets.  The digest says,
for each bucket, in which quarter of all bucket counts its count lies, plus the
text's length on a logarithmic scale.  Texts that differ little have digests
that differ little; equal texts have equal digests.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StringType, StructField, StructType

from visterm.llm.words import slices

BUCKETS = 256
#: Largest difference that the lengths add; each bucket adds up to 3.
LENGTH_WEIGHT = 64
_MOST = 3 * BUCKETS + LENGTH_WEIGHT


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The digest as hexadecimal text: two digits of length, then two bits per bucket.  A null text counts as empty."""
    digests = []
    for texts in slices(text):
        data, n = texts.data.astype(np.uint32), len(texts)
        owner = texts.owners()
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        triplet = (data[inside] << 16) | (data[inside + 1] << 8) | data[inside + 2]
        bucket = (triplet * np.uint32(0x9E3779B1)) >> np.uint32(24)
        counts = np.bincount(owner[inside] * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
        cuts = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        quarter = (counts[:, :, None] > cuts[:, None, :]).sum(axis=2, dtype=np.uint8).reshape(n, -1, 4)
        packed = (quarter << np.array([6, 4, 2, 0], dtype=np.uint8)).sum(axis=2, dtype=np.uint8)
        length = np.minimum(255, np.round(8 * np.log2(1 + np.diff(texts.offsets)))).astype(np.uint8)
        digests += [row.tobytes().hex() for row in np.column_stack([length, packed])]
    return pa.array(digests, pa.string())


def _digits(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(column.to_pylist())), dtype=np.uint8).reshape(len(column), -1)
    quarters = (raw[:, 1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3
    return raw[:, 0].astype(int), quarters.reshape(len(column), -1).astype(np.int8)


@F.arrow_udf(BinaryType())
def packed(text: pa.Array) -> pa.Array:
    """Texts compressed for the way through a shuffle."""
    return pa.array([zlib.compress(t.as_buffer(), 1) for t in text], pa.binary())


@F.arrow_udf(StringType())
def spliced(one: pa.Array, following: pa.Array) -> pa.Array:
    """Packed texts ``one`` with their last third replaced by as much from the start of ``following``."""
    out = []
    for a, b in zip(one, following):
        text, other = zlib.decompress(a.as_buffer()).decode(), zlib.decompress(b.as_buffer()).decode()
        third = len(text) // 3
        out.append(text[: len(text) - third] + other[:third])
    return pa.array(out, pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """1 for equal fingerprints down to 0 for the largest possible difference."""
    if not len(one):
        return pa.array([], pa.float64())
    (length1, quarters1), (length2, quarters2) = _digits(one), _digits(other)
    difference = np.abs(quarters1 - quarters2).sum(axis=1, dtype=int) + np.minimum(LENGTH_WEIGHT, 4 * np.abs(length1 - length2))
    return pa.array(1 - difference / _MOST)


def _ranges(tops: list[int]):
    """The range of an id, whose highest id ``tops`` names, and the range that this id's row closes as a follower, or null."""
    bounds = np.array(tops, dtype=np.int64)

    @F.arrow_udf(StructType([StructField("own", IntegerType()), StructField("closes", IntegerType())]))
    def place(ids: pa.Array) -> pa.Array:
        values = pc.fill_null(ids, -(2**63)).to_numpy()
        own = np.searchsorted(bounds, values)
        is_top = np.append(bounds, 0)[own] == values if len(bounds) else np.zeros(len(own), dtype=bool)
        closes = (own + 1) % max(1, len(bounds))
        return pa.StructArray.from_arrays(
            [pa.array(own.astype(np.int32)), pa.array(closes.astype(np.int32), mask=~is_top | ids.is_null().to_numpy(False))],
            names=["own", "closes"],
        )

    return place


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Give each document the ``columns`` of the next one by descending ``doc_id`` as a struct ``next``; the first follows the last.

    Ids are cut into ranges whose highest ids are known, so the document that
    follows a range's lowest one is known too and travels along.  Whole texts
    are shuffled once, and no range grows with the table.  Null ids come last;
    rows with equal ids follow each other by the hash of ``columns``.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 100 * parts)).first()[0]
    placed = docs.withColumn("_place", _ranges(sorted(set(cuts or [])))("doc_id")).select(
        *docs.columns,
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("_place.own").alias("range"), F.lit(False).alias("follows")),
                    F.struct(F.col("_place.closes").alias("range"), F.lit(True).alias("follows")),
                ),
                lambda x: x["range"].isNotNull(),
            )
        ).alias("_at"),
    )
    order = Window.partitionBy("_at.range").orderBy("_at.follows", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    after = F.struct(*columns)
    first = F.first(after).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        placed.withColumn("next", F.coalesce(F.lead(after).over(order), first))
        .where("not _at.follows")
        .drop("_at")
    )


def edited_copies(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and a copy whose end comes from the next document.

    Takes ``doc_id`` and ``text``.  The copy's last third, rounded down, is
    replaced by as many code points from the start of the next document by
    descending ``doc_id``, or by all of it if it is shorter.  Returns
    ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness of the text and its
    copy) and ``near_next`` (likeness of the text and the next document).

    A null text counts as empty.  A single document is its own next one.
    Rows that repeat an id are all returned.  An empty table stays empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    small = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), packed("text").alias("packed"), fingerprint("text").alias("fingerprint")
    )
    return (
        with_next(small, "packed", "fingerprint")
        .select("doc_id", "n_chars", spliced("packed", "next.packed").alias("edited"), "fingerprint", F.col("next.fingerprint").alias("_next"))
        .withColumn("edited_fingerprint", fingerprint("edited"))
        .withColumn("near_edited", likeness("fingerprint", "edited_fingerprint"))
        .withColumn("near_next", likeness("fingerprint", "_next"))
        .drop("_next")
    )
