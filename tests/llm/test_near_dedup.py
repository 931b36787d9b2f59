"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
import time

import pyarrow as pa
import pytest

from visterm.llm import near_dedup
from visterm.llm.near_dedup import near_duplicates


def exact(rows, percent, size=5):
    sets, lower = {}, str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def result(spark, rows, percent):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(df, percent).collect()
    assert len(got) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    """Invented texts: families of copies with some words changed, around the threshold."""
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.randint(6, 400))
        for copy in range(rng.choice([1, 2, 5, 40])):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40)) if copy else 0):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 + 3, " ".join(words)))
    rng.shuffle(rows)
    assert result(spark, rows, percent) == exact(rows, percent)


def test_odd_rows(spark):
    rows = [(5, None), (1, ""), (2, " \n"), (9, "One two"), (4, "one\ttwo"), (3, "two one"), (8, "a b c d e"), (7, "A  b c\nd E"), (6, "é É")]
    assert result(spark, rows, 85) == exact(rows, 85)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "A b")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(df).collect()), key=str)
    assert got == [(2, 1, 2, True), (2, 1, 2, True), (3, 1, 2, False), (None, 1, None, True)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_many_rows_of_one_signature_take_linear_time():
    """Signatures made up for the test: 60,000 rows of three different ones, which all pairs would take minutes."""
    n = 60_000
    kinds = [bytes([k]) * 128 for k in (1, 1, 9)]
    kinds[1] = kinds[1][:-1] + b"\x02"
    rows = [kinds[i * 3 // n] for i in range(n)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(n), pa.int64()), "tree": pa.array([0] * n, pa.int32()), "signature": pa.array(rows, pa.binary())})
    start = time.monotonic()
    (links,) = near_dedup._neighbours(100)(iter([batch]))
    assert time.monotonic() - start < 20
    assert dict(zip(*links.to_pydict().values())) == {i: 0 if i < 2 * n // 3 else 2 * n // 3 for i in range(1, n) if i != 2 * n // 3}
