"""The tree of shared beginnings against a plain Python one."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from visterm.llm import prefix_trie
from visterm.llm.queries import share_conversation_starts


def expected(spark, df):
    """Nodes of the tree; turns with equal numbers follow each other by the hashes of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = df.select("conv_id", "turn", role, text, F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text)).collect()
    own = defaultdict(list)
    for c, turn, *rest in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[4], r[5])):
        own[c].append((rest[0], rest[1]))
    nodes = defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        turns = own.get(c - c % 20, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append((c, d == len(turns)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for key in sorted(nodes, key=len, reverse=True):
        leaves[key] += children[key] == 0
        saved[key] += (len(nodes[key]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        if key:
            children[key[:-1]] += 1
            leaves[key[:-1]] += leaves[key]
            saved[key[:-1]] += saved[key]
    return sorted(
        (
            (members[0][0], len(key), nodes[key[:-1]][0][0] if key else None, len(members), children[key], leaves[key], saved[key],
             hashlib.sha256(",".join(str(c) for c, ends in members if ends).encode()).hexdigest())
            for key, members in nodes.items()
        ),
        key=str,
    )


def result(df):
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.branched(df)).collect()), key=str)


def test_tree_equals_plain_one(spark, monkeypatch):
    """Made-up turns of few different texts, with many equal beginnings, small shards and short pieces."""
    monkeypatch.setattr(prefix_trie, "SHARD_MEMBERS", 25)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 150)
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", 4)
    rng = random.Random(12)
    says = ["hello there", "no", "", None, "tell me  more\nnow", "é 日本"]
    rows = [
        (c, turn, rng.choice(["user", "user", None]), rng.choice(says[: 2 + turn]) if turn < 4 else "and so on")
        for c in rng.sample(range(900), 350) for turn in range(rng.choice([1, 2, 3, 4, 6, 14]))
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("depth", F.lit("own"))
    assert result(df) == expected(spark, df)


def test_no_turns_and_no_ids(spark):
    df = spark.createDataFrame([(None, 0, "user", "x"), (3, None, None, None)], "conv_id long, turn int, role string, text string")
    assert result(df.where("conv_id is not null")) == result(df) == expected(spark, df.where("conv_id is not null"))
    assert result(df.limit(0)) == []


def test_slots_are_dense_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 50_000), dtype=np.uint64)
    table = prefix_trie.SlotTable(*keys[:, :40_000])
    assert sorted(table.slots(*keys[:, :40_000])) == list(range(40_000))
    assert set(table.slots(*keys[:, 40_000:])) == {-1}


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_conversations(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in share_conversation_starts(spark, tables).collect()), key=str)
    assert got == expected(spark, spark.read.parquet(f"{tables}/conversations.parquet"))
