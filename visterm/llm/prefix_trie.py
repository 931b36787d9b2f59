"""The tree of shared beginnings of conversations, with what caching them would save.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it.  Nodes are found by digests of the sequences
and then counted up the tree:

1. Subtrees of few members are dealt to shards, whole.  A shard numbers its
   digests by a minimal perfect hash, so that all counts lie in flat arrays
   without gaps.  Each node's parent is a slot number, verified by its digest.
   Level by level from the deepest, the counts of a level are added to the
   slots of their parents.
2. The nodes above the shards have many members each, so there are few.  They
   are counted the same way in one last table, on top of the shards' sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visterm.llm.frames import saved, written
from visterm.llm.mixing import word_count
from visterm.llm.words import mix
from visterm.operators.ranks import ranked

#: A subtree of at most this many members lies in one shard.
SHARD_MEMBERS = 10_000
#: Turns that a shard holds, about.
SHARD_TURNS = 200_000
#: Longer conversations are digested in pieces of this many turns.
PIECE_TURNS = 65_536

_EMPTY = hashlib.sha256().hexdigest()


class SlotTable:
    """Numbers 0 to n - 1 for n distinct pairs of integers, by a minimal perfect hash.

    Keys that alone fall on a bit of a level are placed there; the others go
    on to the next level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros((2, len(high)), dtype=np.uint64)
        left = np.arange(len(high))
        placed = 0
        while len(left):
            at = self._places(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            numbers = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            own = alone[at]
            self.keys[:, numbers[at[own]]] = high[left[own]], low[left[own]]
            self.levels.append(numbers)
            placed += int(own.sum())
            left = left[~own]

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for a key that isn't in the table."""
        found = np.full(len(high), -1)
        left = np.arange(len(high))
        for level, numbers in enumerate(self.levels):
            found[left] = numbers[self._places(high[left], low[left], level, len(numbers))]
            left = left[found[left] < 0]
        same = (found >= 0) & (self.keys[0, found] == high) & (self.keys[1, found] == low) if len(self.keys[0]) else found >= 0
        return np.where(same, found, -1)


_NODE = "d1 long, d2 long, p1 long, p2 long, depth long, conv_id long, n_convs long"
_SUMS = "n_children long, n_leaves long, saved_tokens long"


def _count_up(nodes: pa.Table) -> pa.Table:
    """Add the counts of all nodes to those of their parents; ``top`` marks nodes whose parent isn't here."""
    column = {n: nodes.column(n).to_numpy() for n in nodes.column_names}
    d1, d2, p1, p2 = (column[n].view(np.uint64) for n in ("d1", "d2", "p1", "p2"))
    table = SlotTable(d1, d2)
    slot = table.slots(d1, d2)
    parent = np.where(column["depth"] > 0, table.slots(p1, p2), -1)
    children, leaves, saved_tokens, conv = (np.zeros(len(slot), dtype=np.int64) for _ in range(4))
    children[slot], leaves[slot], saved_tokens[slot] = column["n_children"], column["n_leaves"], column["saved_tokens"]
    conv[slot] = column["conv_id"]
    order = np.argsort(-column["depth"], kind="stable")
    depths = column["depth"][order]
    for level in np.split(order, np.flatnonzero(depths[1:] != depths[:-1]) + 1):
        own = slot[level]
        leaves[own] += children[own] == 0
        up = parent[level] >= 0
        own, above = own[up], parent[level][up]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[own])
        np.add.at(saved_tokens, above, saved_tokens[own])
    counted = {"n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved_tokens[slot]}
    parents = pa.array(conv[parent], mask=parent < 0) if len(conv) else pa.array([], pa.int64())
    names = [c.split()[0] for c in _NODE.split(", ")]
    return pa.table({n: nodes.column(n) for n in names} | counted | {"parent_conv_id": parents, "top": parent < 0})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's sorted ids, joined by commas, as they stream by; a node's ids may span batches."""
    node, digest = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"d1": pa.array([node[0]], pa.int64()), "d2": pa.array([node[1]], pa.int64()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        d1, d2, ids = (batch.column(i).to_numpy() for i in range(3))
        for part in np.split(np.arange(len(ids)), np.flatnonzero((d1[1:] != d1[:-1]) | (d2[1:] != d2[:-1])) + 1):
            if not len(part):
                continue
            key = int(d1[part[0]]), int(d2[part[0]])
            text = ",".join(map(str, ids[part].tolist())).encode()
            if key == node:
                digest.update(b"," + text)
            else:
                if node is not None:
                    yield closed()
                node, digest = key, hashlib.sha256(text)
    if node is not None:
        yield closed()


def _salted(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), "depth", "content", "check")


def branched(conversations: DataFrame) -> DataFrame:
    """Turns of conversations rebuilt to share beginnings: ``conv_id``, ``depth`` (from 1), ``length``, ``content``, ``check``, ``words``.

    Conversation c gets the first h turns of conversation c - c % 20 in place
    of its own first h, where h is the CRC-32 of its decimal id modulo 4.  If
    that conversation has fewer turns, c gets all of them.  A conversation of
    which nothing is left gives one row of depth 0.  ``content`` and ``check``
    are hashes of role and text.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("content"), F.xxhash64(F.lit(1), "role", "text").alias("check"), word_count().alias("words")
    )
    placed = ranked(hashed, F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("content"), F.asc("check"))
    taken = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(4))
    sizes = saved(placed.groupBy("conv_id").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("size")).withColumn("taken", taken))
    base = F.col("conv_id") - F.col("conv_id") % 20
    heads = sizes.select(F.col("conv_id").alias("base"), F.col("size").alias("base_size"))
    got = F.least("taken", F.coalesce("base_size", F.lit(0)))
    plans = sizes.withColumn("base", base).join(heads, "base", "left").select(
        "conv_id", "base", "start", "taken", got.alias("got"), (got + F.greatest(F.col("size") - F.col("taken"), F.lit(0))).alias("length")
    )
    at = F.col("rank") - F.col("start")
    columns = ["conv_id", "depth", "length", "content", "check", "words"]
    own = placed.join(plans, "conv_id").where(at >= F.col("taken")).withColumn("depth", at - F.col("taken") + F.col("got") + 1).select(*columns)
    first = placed.join(sizes.select("conv_id", "start"), "conv_id").where((F.col("conv_id") % 20 == 0) & (at < 3))
    first = first.select(F.col("conv_id").alias("base"), (at + 1).alias("depth"), "content", "check", "words")
    shared = first.join(plans, "base").where(F.col("depth") <= F.col("got")).select(*columns)
    nothing = F.lit(0).cast("long")
    empty = plans.where("length = 0").select("conv_id", nothing.alias("depth"), "length", *[nothing.alias(c) for c in columns[3:]])
    return own.unionByName(shared).unionByName(empty)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Add digests of the turns up to each row (``d1``, ``d2``) and up to the one before (``p1``, ``p2``)."""
    piece = F.floor((F.col("depth") - 1) / PIECE_TURNS)
    salted = turns.select(
        "conv_id", "depth", "length", "words", piece.alias("piece"),
        *[F.when(F.col("depth") > 0, _salted(i)).otherwise(F.lit(0)).alias(f"x{i}") for i in (1, 2)],
    )
    # Digests are sums by exclusive or, so each piece of a long conversation is summed apart and the sums of earlier pieces are added.
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = written(
        salted.where(F.col("length") > PIECE_TURNS).groupBy("conv_id", "piece").agg(*[F.bit_xor(f"x{i}").alias(f"x{i}") for i in (1, 2)])
        .select("conv_id", "piece", *[F.bit_xor(f"x{i}").over(before).alias(f"e{i}") for i in (1, 2)])
    )
    upto = Window.partitionBy("conv_id", "piece").orderBy("depth")
    summed = salted.join(earlier, ["conv_id", "piece"], "left")
    digests = [F.bit_xor(f"x{i}").over(upto).bitwiseXOR(F.coalesce(f"e{i}", F.lit(0))).alias(f"d{i}") for i in (1, 2)]
    return summed.select("*", *digests).select(
        "conv_id", "depth", "length", "words", "d1", "d2", *[F.col(f"d{i}").bitwiseXOR(F.col(f"x{i}")).alias(f"p{i}") for i in (1, 2)]
    )


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the tree of beginnings of ``turns``, as ``branched`` returns them.

    Returns per node ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of its subtree),
    ``saved_tokens`` (words that all but one member of each node of its
    subtree would not send again) and ``ends_sha256``, a digest of the ids of
    the members that end there.

    The root is the beginning without turns, which all conversations share.
    Without conversations the result is empty.
    """
    rows = written(_prefixes(turns))
    found = written(
        rows.where("depth > 0").groupBy("d1", "d2").agg(
            F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        )
    )
    zero = F.lit(0).cast("long")
    ends = rows.where("depth = length")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(*[zero.alias(n) for n in ("d1", "d2", "p1", "p2", "depth")], "conv_id", "n_convs", zero.alias("words"))
    own = ["d1", "d2", "p1", "p2", "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")]
    common = written(found.where(F.col("n_convs") > SHARD_MEMBERS).union(root))

    # The shard of a conversation's rarer nodes is that of the first of them.
    rarer = rows.where("depth > 0").join(common.select("d1", "d2"), ["d1", "d2"], "left_anti")
    shards = rarer.groupBy("conv_id").agg(F.min(F.struct("depth", "d1", "d2")).alias("first"))
    n_shards = -(-rows.count() // SHARD_TURNS) or 1
    shards = shards.select("conv_id", F.pmod(F.xxhash64("first.d1", "first.d2"), F.lit(n_shards)).alias("shard"))
    dealt = found.where(F.col("n_convs") <= SHARD_MEMBERS).select(*own, zero.alias("n_children"), zero.alias("n_leaves")).join(shards, "conv_id")
    schema = f"{_NODE}, {_SUMS}, parent_conv_id long, top boolean"
    lower = written(dealt.groupBy("shard").applyInArrow(_count_up, schema))

    sums = [c.split()[0] for c in _SUMS.split(", ")]
    below = lower.where("top").groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    upper = common.select(*own).join(below, ["d1", "d2"], "left").select(
        *own[:-1], F.coalesce("children", zero).alias("n_children"), F.coalesce("leaves", zero).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", zero)).alias("saved_tokens"),
    )
    # One row per node of many members, so one table holds them all.
    upper = upper.groupBy().applyInArrow(_count_up, schema)
    parents = common.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("above"))
    tops = lower.where("top").join(parents, ["p1", "p2"]).withColumn("parent_conv_id", F.col("above")).select(*lower.columns)
    nodes = lower.where("not top").union(tops).union(upper)

    digests = (
        ends.select("d1", "d2", "conv_id").repartition("d1", "d2").sortWithinPartitions("d1", "d2", "conv_id")
        .mapInArrow(_end_digests, "d1 long, d2 long, ends_sha256 string")
    )
    return nodes.join(digests, ["d1", "d2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *sums, F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    )
