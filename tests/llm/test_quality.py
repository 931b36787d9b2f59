"""Text counts against plain Python, and the verdicts on clean and junk rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visterm.llm.quality import adaptive_limits, keep_good, rate_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    earlier, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in earlier
            earlier.add(line)
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_counts_and_verdicts(spark):
    """Invented texts; every tenth is junk made of symbols."""
    rng = random.Random(5)
    vocabulary = [f"wört{i}" for i in range(900)] + ["a", "b", "日本", "é"]
    rows = []
    for i in range(300):
        text = rng.choice([" ", "\n", "  \t"]).join(rng.choices(vocabulary, k=rng.randint(1, 200)))
        if i % 10 == 0:
            text = " ".join(w + "###" for w in rng.choices(vocabulary, k=120))
        if i % 7 == 0:
            text += "\n" + text[:60] + "\n\n" + text[:60] + "\n "
        rows.append((i, text, rng.choice(["en", None]), rng.choice(["a", "b", None])))
    rows += [(1000, None, None, None), (1001, "", "en", "a"), (1002, "x" * 3_000_000, "en", "a"), (1003, "a b c a b c", "en", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("counts", F.lit(1))
    got = {r["doc_id"]: r["quality"] for r in rate_quality(df).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        q = got[doc_id]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"], q["base_failed"]) == counts(text), doc_id
        assert not (q["kept"] and q["base_failed"])
        if not q["base_failed"] and not q["n_dup_lines"]:
            assert q["kept"] == (q["n_symbols"] == 0)
    good = keep_good(df)
    assert good.columns == df.columns
    assert good._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1  # every text is counted once
    assert {r["doc_id"] for r in good.collect()} == {i for i, q in got.items() if q["kept"]}
    assert rate_quality(df.limit(0)).count() == 0


def test_a_source_of_junk_does_not_set_its_own_standard(spark):
    """Invented texts; nine in ten of one large source are made of symbols."""
    rng = random.Random(6)
    rows = []
    for i in range(1600):
        source = "spam" if i % 2 else rng.choice(["a", "b", "c"])
        junk = source == "spam" and i % 20 != 1
        rows.append((i, " ".join(f"word{rng.randrange(5000)}" + "#$" * (junk and rng.random() < 0.8) for _ in range(80)), "en", source, junk))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    assert {r["doc_id"] for r in keep_good(df).collect()} == {r[0] for r in rows if not r[4]}


def test_limits_equal_those_of_exact_quartiles_in_every_run(spark):
    """Made-up counts of one language with two sources."""
    rng = random.Random(7)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
    rows = [("en", rng.choice("ab"), (100, 1000, rng.randrange(60), 0, rng.randrange(100), rng.randrange(500), 10)) for _ in range(3000)]
    df = spark.createDataFrame(rows, f"lang string, source string, counts struct<{', '.join(f'{n}: long' for n in names)}>")

    def limit(group, part, whole, least):
        rates = sorted(r[2][part] / r[2][whole] for r in rows if r[1] in group)
        low, high = rates[-(-len(rates) // 4) - 1], rates[-(-3 * len(rates) // 4) - 1]
        return high + max(4 * (high - low), least), len(rates)

    def limits():
        return {r["source"]: r["limits"] for r in adaptive_limits(df.repartition(rng.randint(1, 9))).collect()}

    got = limits()
    assert got == limits()
    for name, part, whole, least in (("symbol_rate", 2, 0, 0.1), ("repeat_rate", 4, 0, 0.2), ("capital_rate", 5, 1, 0.2)):
        together, _ = limit("ab", part, whole, least)
        own = {s: limit(s, part, whole, least) for s in "ab"}
        for source, (value, n) in own.items():
            mixed = (n * value + 200 * together) / (n + 200)
            assert got[source][name] == pytest.approx(min(mixed, min(v for v, _ in own.values())), abs=1e-6)
