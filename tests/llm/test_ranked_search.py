"""Ranked search against a plain Python scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visterm.llm import ranked_search
from visterm.llm.queries import search_items

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(TERM, (text or "").translate(LOWER))


def expected(docs, items, best):
    counts = {i: Counter(terms(text)) for i, text in docs}
    n_docs = sum(bool(c) for c in counts.values())
    total = sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + (25 * sum(c.values()) * n_docs) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_ranks_equal_those_of_scoring_all(spark, monkeypatch):
    """Invented texts with common and rare words, many ties, and small blocks and slices."""
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 60)
    monkeypatch.setattr(ranked_search, "SLICE_ITEMS", 7)
    monkeypatch.setattr(ranked_search, "OWNER_SHARES", (0.01, 0.05, 0.2))
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.expovariate(0.02))}" for _ in range(4000)] + ["Été", "日本語", "x-y", "A_B"] * 9
    docs = [(i * 3 - 40, " ".join(rng.choices(vocabulary, k=rng.randint(0, 120)))) for i in range(500)]
    docs += [(9000 + i, docs[i % 3][1].upper()) for i in range(60)] + [(8000, None), (8001, ""), (8002, "w1 " * 100_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(30)] + [(70, None), (71, "?!"), (72, "nowhere")]
    got = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("own")).repartition(5),
        spark.createDataFrame(items, "item_id long, text string").withColumn("item", F.lit("own")),
        best=6,
    )
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items, 6)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "A"), (5, "A"), (None, "c c")], "item_id long, text string")
    got = ranked_search.search(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, got), key=str) == [(5, 1, 1), (None, 1, 2)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_benchmark_items(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet").select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = search_items(spark, tables)
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items, 20)
