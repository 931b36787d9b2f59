"""Fingerprints and edited copies against a plain walk over the sorted documents."""

import random

import pytest

from visterm.llm.fingerprint import edited_copies


def expected(rows):
    ordered = sorted(rows, reverse=True)
    out = {}
    for at, (doc_id, text) in enumerate(ordered):
        text, following = text or "", ordered[(at + 1) % len(ordered)][1] or ""
        third = len(text) // 3
        out[doc_id] = (len(text), text[: len(text) - third] + following[:third])
    return out


@pytest.mark.parametrize("n", [1, 2, 500])
def test_edited_text_and_scores(spark, n):
    rng = random.Random(n)
    words = ["alpha", "βήτα", "gamma", "δέλτα", "😀", "omega", "the", "of"] + [f"w{i}" for i in range(500)]
    rows = [(i * 3 - 40, " ".join(rng.choices(words, k=rng.randint(0, 300))) if i % 17 else None) for i in range(n)]
    got = edited_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited"]) for r in got} == expected(rows)
    assert len(got) == n and all(0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1 for r in got)
    long = [r for r in got if r["n_chars"] > 600]
    assert sum(r["near_edited"] > r["near_next"] for r in long) >= 0.95 * len(long)


def test_equal_texts_null_ids_and_empty_table(spark):
    rows = [(None, "x y z"), (4, "x y z"), (4, "x y z"), (1, ""), (2, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = edited_copies(df).collect()
    assert len(got) == len(rows)
    assert len({r["fingerprint"] for r in got if r["n_chars"]}) == 1
    assert len({r["fingerprint"] for r in got if not r["n_chars"]}) == 1
    assert edited_copies(df.limit(0)).count() == 0
    assert edited_copies(df.where("doc_id is null")).count() == 2
