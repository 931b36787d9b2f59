"""Spans of the exact formats against Python's regular expressions, on invented data."""

import random
import re

from pyspark.sql import functions as F

from visterm.llm.private_data import FEATURES, KINDS, find_private_data, fit_choice


def luhn(digits):
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(int(c) for c in reversed(digits)))
    return total % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda w, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda w, d: all(int(p) <= 255 for p in w.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda w, d: 12 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda w, d: 9 <= len(d) <= 15),
}


def expected(text):
    out = []
    for kind, (pattern, valid) in CHECKS.items():
        for m in re.finditer(pattern, text or ""):
            if valid(m[0], re.sub("[^0-9]", "", m[0])):
                out.append((kind, m.start(), m.end(), m[0]))
    return sorted(out)


def test_exact_formats(spark):
    """Made-up addresses and numbers, whole and broken, in random order."""
    rng = random.Random(1)
    pieces = [
        "é😀", " ", " ", "a@b.c_d@e.f", "x.y+z@mail-1.example.com", "@", "a@b", ".", "-", "+", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1.5",
        "0010.1.1.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "5", "12", "+1 (017) 555-7713", "+49 30 1234567.", "word",
        "+1-", "(", ")", "79927398713", "00 ", "tel ", "call 0171 5550123 now",
    ]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 40)))) for i in range(1500)]
    rows += [(2000, None), (2001, "")]
    got = find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert sorted((KINDS[s["kind"]], s["start"], s["end"], s["word"]) for s in r["base"]) == expected(texts[r["doc_id"]]), texts[r["doc_id"]][:300]
        for s in r["added"]:
            assert texts[r["doc_id"]][s["start"] : s["end"]] == s["word"]
            assert not any(b["start"] < s["end"] and b["end"] > s["start"] for b in r["base"])


def test_national_numbers_and_spelled_addresses(spark):
    """Made-up numbers and addresses without plus or at sign are found, also where they are common; other numbers are not."""
    rng = random.Random(4)

    def digits(n):
        return "".join(rng.choices("123456789", k=n))

    known = [
        lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"jo.{digits(2)}@mail{digits(1)}.example.com",
        lambda: "9" + digits(15), lambda: f"ISBN 978-3-16-{digits(6)}-0", lambda: f"20{digits(1)}1-05-1{digits(1)}",
    ]
    personal = [
        lambda: f"({digits(3)}) 555-{digits(4)}", lambda: f"0{digits(3)} 555{digits(4)}",
        lambda: f"jo{digits(2)} (at) host.example.org", lambda: f"ann{digits(2)}(at)example.org", lambda: f"eve{digits(2)} [at] example [dot] org",
    ]
    other = [lambda: f"order {digits(10)}", lambda: "8" + digits(15), lambda: f"201{digits(1)}-11-0{digits(1)}", lambda: "me @ home", lambda: "1999-2004"]
    rows, want = [], {}
    for i in range(1200):
        planted = rng.choice(known if i % 2 else personal if i % 4 else other)()
        rows.append((i, f"some words {planted} and more"))
        want[i] = [planted] if i % 2 == 0 and i % 4 else []
    found = {r["doc_id"]: [s["word"] for s in r["added"]] for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == want


def test_very_long_runs(spark):
    """Long runs that match nothing, or one long match, take time in proportion to their length."""
    rows = [(1, "a" * 300_000), (2, "1" * 300_000), (3, "a@b" + ".c" * 50_000), (4, "+1" + "(" * 100_000), (5, "a" * 300_000 + "@")]
    got = {r["doc_id"]: r["base"] for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: len(b) for i, b in got.items()} == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0}
    assert (got[3][0]["start"], got[3][0]["end"]) == (0, 100_003)


def test_clean_texts_gain_nothing_and_empty_table(spark):
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("plain words only").alias("text"))
    assert all(not r["base"] and not r["added"] for r in find_private_data(df).collect())
    assert find_private_data(df.limit(0)).count() == 0


def test_every_example_counts(spark):
    """Made-up examples: personal ones, longer than the others, are those whose hashes come last."""
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("start"))
    last = (F.xxhash64("doc_id", "start") > int(0.8 * 2**63)).cast("int")
    examples = rows.select("*", last.alias("label"), *[(last * 5 + i).cast("double").alias(f) for i, f in enumerate(FEATURES)])
    chosen = fit_choice(examples)
    assert chosen is not None
    assert examples.where(chosen(F.struct(*FEATURES)) != (F.col("label") == 1)).count() == 0
