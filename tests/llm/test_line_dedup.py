"""Repeated lines against a comparison of all pairs of lines."""

import random

from pyspark.sql import functions as F

from visterm.llm.line_dedup import MIN_WORDS, drop_repeated_lines, repeated_lines


def word_distance_at_most_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(rows):
    lines = sorted((i, n, line.split()) for i, text in rows for n, line in enumerate((text or "").split("\n")))
    lines = [x for x in lines if x[2]]
    out, seen, kept = {}, [], []
    for i, n, words in lines:
        if words in seen:
            out[i, n] = False
        elif len(words) >= MIN_WORDS and any(len(w) >= MIN_WORDS and word_distance_at_most_one(words, w) for w in kept):
            out[i, n] = True
        else:
            kept.append(words)
        seen.append(words)
    return out


def test_repeated_lines_equal_those_of_all_pairs(spark):
    """Invented lines: copies with zero to three edited words."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    bases = [rng.choices(vocabulary, k=rng.randint(7, 25)) for _ in range(25)]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                at = rng.randrange(len(words))
                words[at : at + rng.choice([0, 1])] = rng.choice([[], [rng.choice(vocabulary)]])
            lines.append(rng.choice([" ", "  ", "\t"]).join(words))
        rows.append((i * 5 % 83, "\n".join(lines)))
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "x " * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_lines(df).collect()
    want = expected(rows)
    assert {(r["doc_id"], r["line_no"]): r["near"] for r in got} == want and len(got) == len(want)
    assert any(want.values()) and not all(want.values())


def test_short_and_unspaced_lines(spark):
    rows = [(1, "read more here\n今日は天気がとても良いです\n \nok"), (2, "read  more here\n今日は天気がとても良いです\n \nno"), (3, "read less here\nok")]
    got = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line_no"], r["near"]) for r in got) == [(2, 0, False), (2, 1, False), (3, 1, False)]


def test_a_chain_of_edits_keeps_lines_unlike_all_kept_ones(spark):
    """Made-up lines that each differ by one word from the one before."""
    rows = [(i, " ".join(f"{'new' if k < i else 'old'}{k}" for k in range(12))) for i in range(9)]
    kept = {r["doc_id"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {0, 2, 4, 6, 8}


def invented_lines(rng, n):
    return [" ".join(f"word{rng.randrange(5000)}" for _ in range(15)) for _ in range(n)]


def test_documents_lose_repeated_lines_only(spark):
    footer = "all rights are reserved by the owner of this page"
    other = footer.replace("owner", "maker")
    rows = [(1, "one two three four five six seven eight nine\n" + footer), (2, "a b c d e f g h i j k\n" + other + "\nend"), (3, footer), (None, None), (4, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1)).withColumn("n", F.lit("x")).withColumn("id", F.lit(3))
    got = drop_repeated_lines(df)
    assert got.columns == df.columns
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts == {1: rows[0][1], 2: "a b c d e f g h i j k\nend", None: None, 4: ""}
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_passages_of_others_go_and_whole_copies_stay(spark):
    """Made-up documents: three sources, one made of their passages, a near copy, and the lines of a source in another order."""
    rng = random.Random(9)
    a, b, c, own = (invented_lines(rng, n) for n in (20, 20, 20, 2))
    shuffled = rng.sample(a, len(a))
    rows = [(1, a), (2, b), (3, c), (4, a[:6] + b[:6] + own + c[:6]), (5, a[:19] + own[:1]), (6, shuffled)]
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_lines(df).collect()}
    assert got == {1: a, 2: b, 3: c, 4: own, 5: a[:19] + own[:1]}
