"""The rule classifier: statistics against plain Python, held-out accuracy, and tables with nothing to learn."""

import random
import re

import pytest
from pyspark.sql import functions as F

from visterm.llm.queries import score_quality
from visterm.llm.rule_ensemble import fit_rules, score_texts, text_statistics


def plain(text):
    text = text or ""
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    n, chars = max(len(words), 1), sum(map(len, words))
    lines = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) for line in text.split("\n"))
    return [
        len(words), chars / n, len(re.findall(r"[#$%&*+/<=>@\[\]\\^_`{|}~]", text)) / n, len(re.findall(r"[.,;:!?'\"()-]", text)) / n,
        len(re.findall("[A-Z]", text)) / max(chars, 1), len(re.findall("[0-9]", text)) / max(chars, 1), len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, len(words) / max(lines, 1),
    ]


def invented(rng, label):
    """A made-up text: plain words, or words with symbols or stuck on one word."""
    words = [f"word{rng.randrange(3000)}" for _ in range(rng.randint(30, 300))]
    if not label:
        words = [w + "#$" for w in words] if rng.random() < 0.5 else words[:9] + [words[0]] * len(words)
    return " ".join(words) + "."


def test_statistics(spark):
    texts = [None, "", " \n\t", "One one TWO, 2 two two!\n\nÉtoile #1 {é} 日本語 a-b\n x", "w " * 400_000, "no_break"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", text_statistics("text").alias("s"))
    for row in df.collect():
        assert list(row["s"]) == pytest.approx(plain(texts[row["i"]])), row["i"]


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    df = spark.createDataFrame(rows + [(5000, None, 1), (None, "x", 0)], "doc_id long, text string, label int").withColumn("score", F.lit("mine"))
    known = df.where("doc_id < 600").select("doc_id", "label").union(spark.createDataFrame([(1, None), (99999, 1)], "doc_id long, label int"))
    got = {r["doc_id"]: r["score"] for r in score_texts(df, known).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == label for i, _, label in rows[600:]) >= 295


def test_few_rules_are_kept_and_score_as_they_read(spark):
    rng = random.Random(4)
    rows = [(int(i % 2), invented(rng, i % 2)) for i in range(400)]
    examples = spark.createDataFrame(rows, "label int, text string").select("label", text_statistics("text").alias("statistics")).cache()
    fitted = fit_rules(examples)
    assert 0 < len(fitted.rules) < 100
    for row in examples.select("statistics", fitted.score("statistics").alias("score")).limit(40).collect():
        values = row["statistics"].asDict()
        total = fitted.intercept + sum(w for rule, w in fitted.rules if all(lo < values[n] <= hi for n, (lo, hi) in rule.items()))
        assert row["score"] == pytest.approx(1 / (1 + 2.718281828459045**-total))


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert {r["score"] > 0.9 for r in score_texts(df, labels).collect()} == {True}
    assert {r["score"] for r in score_texts(df, labels.limit(0)).collect()} == {0.5}
    assert score_texts(df.limit(0), labels).count() == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_scores_of_the_documents(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = score_quality(spark, tables)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    assert got.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null")
    right = got.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
