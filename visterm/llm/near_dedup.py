"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full shingle sets.

1. Every text becomes a set of word shingles, a one-byte-per-hash MinHash
   signature and a key of its word sequence.  Documents with equal sequences
   form a class, and only its smallest id goes on.
2. The signatures are sorted once per tree of the forest, each time starting
   at another hash.  Neighbours share a prefix; where a prefix is common, the
   region is cut at deeper prefixes until it is small.  Neighbours whose
   signatures agree well enough are candidates.
3. Candidates connect into loose groups, a superset of the true ones.  Full
   shingle sets meet only within these groups, where every pair is counted
   exactly.  A large group is cut into blocks, and each pair of blocks meets
   in a task of its own, which returns no more links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visterm.llm.frames import components, saved
from visterm.llm.words import mix, sequence_keys, shingle_sets, slices, split_words

HASHES = 128
TREES = 16
#: Prefix length, in hashes, at which a region starts, and the rows above which it is cut at a longer prefix.
FIRST_DEPTH = 2
REGION_ROWS = 512
#: Documents and shingles that one block of a large loose group holds.
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 4_000_000

_seeds = np.random.default_rng(97)
_FLIP = _seeds.integers(0, 2**63, HASHES, dtype=np.uint64)
_FACTOR = _seeds.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> bytes:
    """One byte of the smallest value of each hash function over the set."""
    low = np.full(HASHES, np.uint64(2**64 - 1))
    for i in range(0, len(shingles), 1024):
        values = (shingles[i : i + 1024, None] ^ _FLIP) * _FACTOR
        np.minimum(low, values.min(axis=0), out=low)
    return mix(low).astype(np.uint8).tobytes()


def _profiles(shingle_words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = split_words(texts, fold_case=True)
                sets = shingle_sets(words, shingle_words)
                key1, key2 = sequence_keys(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(key1),
                        pa.array(key2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "key1", "key2", "n_shingles", "signature"],
                )

    return profile


def _regions(tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The region number of each row of sorted signatures."""
    n = len(rows)
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), HASHES)
    shared[tree[1:] != tree[:-1]] = -1
    border = np.zeros(n, dtype=bool)
    border[0] = True
    border[1:] = shared < FIRST_DEPTH
    for depth in range(FIRST_DEPTH + 1, HASHES + 1):
        region = np.cumsum(border) - 1
        large = np.bincount(region)[region] > REGION_ROWS
        if not large.any():
            break
        border[1:] |= large[1:] & large[:-1] & (shared < depth)
    return np.cumsum(border) - 1


def _roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for left, right in pairs:
        for a, b in zip(left.tolist(), right.tolist()):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(n)], dtype=np.int64)


def _alike(rows: np.ndarray, region: np.ndarray, agreeing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one region, or next to each other, that agree in at least so many hashes."""
    n = len(rows)
    left, step = np.arange(n - 1), 1
    while len(left):
        for at in range(0, len(left), 1 << 16):
            part = left[at : at + (1 << 16)]
            part = part[np.count_nonzero(rows[part] == rows[part + step], axis=1) >= agreeing]
            yield part, part + step
        step += 1
        left = left[left + step < n]
        left = left[region[left] == region[left + step]]


def _neighbours(agreeing: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(len(b) for b in held) < 2:
            return
        table = pa.Table.from_batches(held)
        ids = table.column("doc_id").to_numpy()
        tree = table.column("tree").to_numpy()
        rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
        # Rows of equal signatures follow each other; only the first of them is compared with others.
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1) | (tree[1:] != tree[:-1])
        first = np.flatnonzero(new)
        root = first[_roots(len(first), _alike(rows[first], _regions(tree[first], rows[first]), agreeing))][np.cumsum(new) - 1]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return link


def _shingles(shingle_words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                sets = shingle_sets(split_words(texts, fold_case=True), shingle_words)
                own = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own.column(n) for n in ("doc_id", "group", "blocks")] + [pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "group", "blocks", "shingles"],
                )

    return shingle


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets, as products of 0/1 matrices over slices of the shingles."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen[column] > 1
    owner, column = owner[common], (np.cumsum(seen > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), dtype=np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, last, 4096):
        lo, hi = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((n, min(4096, last - low)), dtype=np.float32)
        has[owner[lo:hi], column[lo:hi] - low] = 1
        shared += has @ has.T
    return shared


def _confirmed(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        shared = _shared_counts(sets).astype(np.float64)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        a, b = [], []
        left = np.ones(len(ids), dtype=bool)
        for start in range(len(ids)):
            if not left[start]:
                continue
            reached = np.zeros(len(ids), dtype=bool)
            reached[start] = True
            new = reached
            while new.any():
                new = linked[new].any(axis=0) & ~reached
                reached = reached | new
            left &= ~reached
            members = ids[reached]
            a.append(members)
            b.append(np.full(len(members), members.min()))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union, directly or in a chain.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id of the group) and ``kept`` (whether the document is that one).

    Letters A-Z count as lower case.  A text of fewer words than a shingle has
    its whole word sequence as its only shingle.  A null, empty or blank text
    has no shingles and stands alone.  Rows that share an id count as one
    document.  A row without an id stands alone, is kept, and has no
    ``component_id``.  An empty table gives an empty result.

    The forest misses a pair at the threshold with a probability of about one
    in a thousand million in regions that were not cut, and more where long
    prefixes are common; a group normally holds many other links.
    """
    profiled = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _profiles(shingle_words), "doc_id long, key1 long, key2 long, n_shingles long, signature binary"
        )
    )
    worded = profiled.where("doc_id is not null and n_shingles > 0")
    classes = saved(
        worded.groupBy("key1", "key2").agg(
            F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")
        )
    )

    expected = percent / 100
    agreeing = int(HASHES * (expected - 4 * (expected * (1 - expected) / HASHES) ** 0.5))
    turns = [(t, t * HASHES // TREES) for t in range(TREES)]
    turned = F.array(*[
        F.struct(F.lit(t).alias("tree"), F.concat(F.expr(f"substring(signature, {at + 1})"), F.expr(f"substring(signature, 1, {at})")).alias("signature"))
        for t, at in turns
    ])
    forest = classes.select(F.col("first_id").alias("doc_id"), F.inline(turned))
    candidates = (
        forest.repartitionByRange("tree", "signature")
        .sortWithinPartitions("tree", "signature")
        .mapInArrow(_neighbours(agreeing), "a long, b long")
    )
    grouped = components(candidates).withColumnRenamed("component", "group")
    sized = grouped.join(classes.select(F.col("first_id").alias("node"), "size"), "node")
    blocks = sized.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = grouped.join(blocks, "group").select(F.col("node").alias("doc_id"), "group", "blocks")

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(members.hint("shuffle_hash"), "doc_id")
        .mapInArrow(_shingles(shingle_words), "doc_id long, group long, blocks int, shingles binary")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "shingles", "group", F.least("own", "other").alias("block1"), F.greatest("own", "other").alias("block2"))
    )
    links = met.groupBy("group", "block1", "block2").applyInArrow(_confirmed(percent), "a long, b long")
    found = components(links)

    member = worded.join(classes.select("key1", "key2", "first_id"), ["key1", "key2"]).select("doc_id", "n_shingles", "first_id")
    linked = member.join(found, member.first_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    alone = profiled.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id; all columns stay.

    Of rows that repeat an id, one stays.  Rows without an id all stay.
    """
    dropped = near_duplicates(docs.select("doc_id", "text"), percent, shingle_words).where("not kept").select("doc_id").distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text")))
    return (
        rows.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").withColumn("turn", turn)
        .where("turn = 1 or doc_id is null").select("row.*")
    )
