"""Suggesting labels for images from the visual words that go with each label.

Counting how often words and labels come together in labelled images gives all
labels their models in one pass: a word speaks for a label by how much more of
the label's points it makes up than of all other points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Added to all counts, so that a word never met with a label speaks against it but does not rule it out.
SMOOTHING = 0.5


def label_evidence(counts: DataFrame, truth: DataFrame, labels: list[str]) -> tuple[DataFrame, DataFrame]:
    """What every word says about every label (``cluster_id, label, evidence``), and how common labels are (``label, prior``).

    ``counts`` holds ``file_name, cluster_id, n`` of all images to learn from,
    ``truth`` the distinct ``file_name, label`` of those that have any.  Both
    results are log odds; they have a row for each word and each label.
    """
    every = F.explode(F.array(*[F.lit(x) for x in labels])).alias("label")
    words = counts.groupBy("cluster_id").agg(F.sum("n").alias("word"))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct("file_name"), F.count_distinct("cluster_id")).first()
    points, files, k = totals
    met = counts.join(truth, "file_name")
    both = met.groupBy("cluster_id", "label").agg(F.sum("n").alias("both"))
    own = met.groupBy("label").agg(F.sum("n").alias("own"), F.count_distinct("file_name").alias("files"))

    def share(part, whole):
        return F.log((part + SMOOTHING) / (whole + SMOOTHING * k))

    zero = F.lit(0)
    grid = words.select("cluster_id", "word", every).join(both, ["cluster_id", "label"], "left").join(own, "label", "left")
    with_label, of_label = F.coalesce("both", zero), F.coalesce("own", zero)
    evidence = share(with_label, of_label) - share(F.col("word") - with_label, points - of_label)
    known = truth.sparkSession.createDataFrame([(x,) for x in labels], "label string").join(own, "label", "left")
    prior = F.log((F.coalesce("files", zero) + SMOOTHING) / (files - F.coalesce("files", zero) + SMOOTHING))
    return grid.select("cluster_id", "label", evidence.alias("evidence")), known.select("label", prior.alias("prior"))


def rank_labels(counts: DataFrame, evidence: DataFrame, prior: DataFrame) -> DataFrame:
    """All labels for every image of ``counts``, likelier ones first: ``file_name, label, score, rank``.

    Words that weren't met in learning say nothing.  Equal scores are ranked by label.
    """
    # A row per word of the codebook and label, and one per label.
    said = counts.join(F.broadcast(evidence), "cluster_id").groupBy("file_name", "label").agg(F.sum(F.col("n") * F.col("evidence")).alias("said"))
    labels = [r["label"] for r in prior.select("label").collect()]
    every = counts.select("file_name").distinct().select("file_name", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    score = F.col("prior") + F.coalesce("said", F.lit(0.0))
    scored = every.join(said, ["file_name", "label"], "left").join(F.broadcast(prior), "label").select("file_name", "label", score.alias("score"))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "label")
    return scored.withColumn("rank", F.row_number().over(best))
