import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from visterm.operators.sampling import take_uniform, uniform, weighted_pick
from visterm.plans import classify


def five_se(trials: int, p: float) -> float:
    return 5 * math.sqrt(trials * p * (1 - p)) + 1


def _points(spark, n=12, width=2):
    rows = [(f"f{i % 4}.png", i, [float(i), float(i * i % 7)]) for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, pos int, vector array<double>")


def test_weighted_pick_matches_weights(spark):
    pts = _points(spark).withColumn("w", (F.col("pos") % 4).cast("double"))
    trials = 4000
    many = pts.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))))
    picks = weighted_pick(many, "w", F.col("trial"), ["file_name", "pos"], by=["trial"])
    counts = {r["pos"]: r["count"] for r in picks.groupBy("pos").count().collect()}
    weights = {r["pos"]: r["w"] for r in pts.collect()}
    total = sum(weights.values())
    assert sum(counts.values()) == trials
    for pos, w in weights.items():
        p = w / total
        got = counts.get(pos, 0)
        assert abs(got - trials * p) <= five_se(trials, p), (pos, got, trials * p)
        if w == 0:
            assert got == 0


def test_uniform_subset_rates(spark):
    pts = _points(spark)
    n, trials = 3, 3000
    many = pts.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))))
    ranked = many.withColumn("u", uniform(F.col("trial"), 0, "file_name", "pos")).withColumn(
        "r", F.row_number().over(Window.partitionBy("trial").orderBy("u", "file_name", "pos"))
    )
    counts = {r["pos"]: r["count"] for r in ranked.where(F.col("r") <= n).groupBy("pos").count().collect()}
    p = n / 12
    for pos in range(12):
        assert abs(counts.get(pos, 0) - trials * p) <= five_se(trials, p)


def test_uniform_sample_is_exact_size_and_partition_independent(spark):
    pts = _points(spark, n=40)
    a = {(r[0], r[1]) for r in take_uniform(pts, 7, 5, ["file_name", "pos"]).collect()}
    b = {(r[0], r[1]) for r in take_uniform(pts.repartition(5), 7, 5, ["file_name", "pos"]).collect()}
    assert a == b and len(a) == 7
    assert len(take_uniform(pts, 100, 5, ["file_name", "pos"]).collect()) == 40


def test_classifier_quality(spark, out_dir):
    import os

    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = classify.image_label_classifier(spark, tables, out_dir=out_dir)
    m = spark.read.parquet(f"{out_dir}/evaluation").first()
    assert scores.count() == m["images"]
    assert m["auc"] >= 0.8
    assert m["accuracy"] >= max(m["positive_share"], 1 - m["positive_share"])
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
