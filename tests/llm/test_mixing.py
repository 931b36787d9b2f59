"""Source targets and systematic draws against plain Python."""

import random
import re

import pytest

from visterm.llm.mixing import copies_to_take


def targets(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = (total - sum(out.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not above:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in above}
        open_ -= above
    return out


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = []
    for source, n in (("a", 900), ("b", 60), ("Z", 300), ("é", 10), (None, 200), ("empty", 5)):
        for _ in range(n):
            words = 0 if source == "empty" else int(rng.paretovariate(1.2) * 5) % 3000
            rows.append((len(rows), " ".join(["w"] * words) if words else rng.choice([None, "", " \n"]), source))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = copies_to_take(df).collect()
    assert len(got) == len(rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    assert all(r["size"] == size[r["doc_id"]] for r in got)
    sizes = {}
    for i, _, s in rows:
        sizes[s] = sizes.get(s, 0) + size[i]
    want = targets(sizes)
    for source in sizes:
        own = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert own[0]["target"] == pytest.approx(want[source])
        assert abs(sum(r["copies"] * r["size"] for r in own) - want[source]) <= 2 * max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    again = copies_to_take(df.repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def test_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "c", None)], "doc_id long, text string, source string")
    assert len(copies_to_take(df).collect()) == 3
    assert copies_to_take(df.limit(0)).count() == 0
