"""Ranked search for the terms of many items, by a pipeline of term owners.

The items' terms are dealt to a few owners by how common they are.  Documents
are dealt to blocks.  For each block, an item has a bundle: the documents
found so far with their scores.  Bundles pass from owner to owner, the one of
the rarest terms first.  Each owner joins them with its postings of the block
and adds what its terms contribute.  All contributions are integers, so the
order does not matter.  After the last owner, the best of all blocks are
selected.

A bundle drops documents that can no longer be among the best of their block:
enough others lie further ahead than all later terms could make up for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visterm.llm.frames import written
from visterm.llm.words import slices, span_hashes

#: An owner takes the terms that at most this share of the documents hold; the last owner takes all others.
OWNER_SHARES = (0.001, 0.01, 0.1)
#: Documents of a block and items of a slice, about; one group of a join holds the bundles of one slice and block.
BLOCK_DOCS = 8192
SLICE_ITEMS = 256
#: Bits of the filter that keeps terms of no item out of the postings; some that pass are dropped by the join.
FILTER_BITS = 1 << 22
#: No term adds more than its weight times this.
MOST_GAIN = 1_000_000

_TERM = np.ones(256, dtype=bool)
_TERM[:128] = [chr(b).isalnum() for b in range(128)]


def _term_counts(wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of terms of every text, and counts of its distinct terms that pass the filter ``wanted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                begin, end, first = texts.spans(_TERM[texts.data])
                terms = span_hashes(texts.running_hash(fold_case=True), begin, end)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                if wanted is not None:
                    slot = (terms % np.uint64(FILTER_BITS)).astype(np.int64)
                    passed = (wanted[slot >> 3] >> (slot & 7)) & 1 == 1
                    terms, owner = terms[passed], owner[passed]
                order = np.lexsort((terms, owner))
                terms, owner = terms[order], owner[order]
                new = np.ones(len(terms), dtype=bool)
                new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                cuts = pa.array(np.searchsorted(owner[at], np.arange(len(texts) + 1)).astype(np.int32))
                counts = np.diff(np.append(at, len(terms)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.ListArray.from_arrays(cuts, pa.array(terms[at].view(np.int64))),
                        pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int64))),
                    ],
                    names=["id", "n", "terms", "counts"],
                )

    return count


def _counted(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    return texts.mapInArrow(_term_counts(wanted), "id long, n long, terms array<long>, counts array<long>")


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit for the remainder of every term; at most ``FILTER_BITS`` remainders reach the driver."""
    # The unsigned remainder, as the tasks compute it; the number of bits is a power of two.
    slots = terms.select(F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)
    bits = np.zeros(FILTER_BITS, dtype=bool)
    bits[slots] = True
    return np.packbits(bits, bitorder="little")


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and where each row's start."""
    column = table.column(name).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])


def _visit(best: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's turn for the bundles of a slice and block: add its terms' gains, and drop documents that are beaten."""

    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        order = np.argsort(postings.column("term").to_numpy(), kind="stable")
        term, doc, gain = (postings.column(n).to_numpy()[order] for n in ("term", "doc_id", "gain"))
        (held, rows), (scores, _) = _lists(bundles, "docs"), _lists(bundles, "scores")
        (own, cuts), (times, _) = _lists(bundles, "terms"), _lists(bundles, "times")
        rest = bundles.column("rest").to_numpy()
        docs = np.unique(np.concatenate([doc, held]))
        doc, held = np.searchsorted(docs, doc), np.searchsorted(docs, held)
        low, high = np.searchsorted(term, own, "left"), np.searchsorted(term, own, "right")
        kept_docs, kept_scores = [], []
        for i in range(len(bundles)):
            total = np.zeros(len(docs), dtype=np.int64)
            total[held[rows[i] : rows[i + 1]]] = scores[rows[i] : rows[i + 1]]
            for t in range(cuts[i], cuts[i + 1]):
                # A document is only once among the postings of a term.
                total[doc[low[t] : high[t]]] += gain[low[t] : high[t]] * times[t]
            alive = np.flatnonzero(total)
            if len(alive) > best:
                level = np.partition(total[alive], -best)[-best]
                alive = alive[total[alive] + rest[i] >= level]
            if last:
                alive = alive[np.lexsort((alive, -total[alive]))[:best]]
            kept_docs.append(docs[alive])
            kept_scores.append(total[alive])
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(d) for d in kept_docs])]).astype(np.int32))
        return pa.table({
            "slice": bundles.column("slice"), "block": bundles.column("block"), "item": bundles.column("item"),
            "docs": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(kept_docs), pa.int64())),
            "scores": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(kept_scores), pa.int64())),
        })

    return visit


def _single(counted: DataFrame) -> DataFrame:
    """Leave one row of each id, the same in every run."""
    row = F.struct(F.xxhash64("n", "terms", "counts").alias("hash"), "row")
    repeated = written(counted.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("first")).where("n > 1").select("id", "first.row"))
    others = counted.select("id", "row").join(repeated.withColumnRenamed("row", "first"), "id").where("row <> first").select("row")
    return counted.join(others, "row", "left_anti")


def search(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``.  Terms are runs of ASCII letters and digits and of all
    characters beyond ASCII; A-Z count as a-z.  A term weighs more the fewer
    documents hold it.  A document gains from each of the item's terms,
    repeats included: more for each further occurrence, but ever less, and
    less in a long document.  Equal scores are ranked by ``doc_id``, and
    documents of score 0 are left out.

    Null and empty texts have no terms, so such items have no result.  Of
    documents that share an id one counts, and documents without an id are
    left out.  Items that are equal in id and text count once; different texts
    of one id are ranked apart.  Empty tables give an empty result.
    """
    queries = written(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()))
    asked = written(_counted(queries.select("item", "text"), None).select(F.col("id").alias("item"), F.inline(F.arrays_zip("terms", "counts"))).toDF("item", "term", "times"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = _single(written(_counted(texts, _filter_of(asked)).withColumn("row", F.monotonically_increasing_id())))
    n_docs, n_terms, n_items = (
        counted.agg(F.count(F.nullif("n", F.lit(0))), F.coalesce(F.sum("n"), F.lit(0))).first() + queries.agg(F.count(F.lit(1))).first()
    )
    n_slices, n_blocks = -(-n_items // SLICE_ITEMS), max(1, -(-n_docs // BLOCK_DOCS))

    held = counted.select(F.col("id").alias("doc_id"), "n", F.inline(F.arrays_zip("terms", "counts"))).toDF("doc_id", "n", "term", "tf")
    owner = F.lit(len(OWNER_SHARES))
    for i in reversed(range(len(OWNER_SHARES))):
        owner = F.when(F.col("df") <= OWNER_SHARES[i] * n_docs, i).otherwise(owner)
    weight = F.floor(1000 * F.log(F.lit(2 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = held.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select("term", weight.alias("weight"), owner.alias("owner"))
    weighed = written(asked.join(weights, "term").withColumn("slice", F.pmod("item", F.lit(max(n_slices, 1))).cast("int")))

    length = F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_terms, 1)}L")
    postings = held.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"), "term", "tf", length.alias("m"))
    gain = F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * m))")

    nothing = F.array().cast("array<long>")
    bundles = weighed.select("slice", "item").distinct().select(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "item", nothing.alias("docs"), nothing.alias("scores")
    )
    for turn in range(len(OWNER_SHARES) + 1):
        mine = F.col("owner") == turn
        asks = weighed.groupBy("item").agg(
            F.collect_list(F.when(mine, F.struct("term", "times"))).alias("asks"),
            F.coalesce(F.sum(F.when(F.col("owner") > turn, F.col("times") * F.col("weight"))), F.lit(0)).alias("rest"),
        ).select("item", F.col("asks.term").alias("terms"), F.col("asks.times").alias("times"), (F.col("rest") * MOST_GAIN).alias("rest"))
        owned = weighed.where(mine).select(F.col("slice").alias("slice"), "term", "weight").distinct()
        gains = postings.join(owned, "term").select("slice", "block", "doc_id", "term", gain.alias("gain"))
        bundles = (
            bundles.join(asks, "item").groupBy("slice", "block").cogroup(gains.groupBy("slice", "block"))
            .applyInArrow(_visit(best, turn == len(OWNER_SHARES)), "slice int, block int, item long, docs array<long>, scores array<long>")
        )

    found = bundles.select("item", F.inline(F.arrays_zip("docs", "scores"))).toDF("item", "doc_id", "score")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(queries.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
