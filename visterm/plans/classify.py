"""Learning image labels from visual content.

``image_label_classifier`` tells whether an image shows a pedestrian, and
``caption_new_images`` suggests super-categories for new images.

For the classifier, each image becomes one feature vector built from its descriptors: the
normalised bag-of-visual-words histogram over a codebook, next to the mean of
its descriptors.  A logistic regression (MLlib, distributed training) is
fitted on the train split only and scores the val split; val labels are used
for evaluation and nothing else.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.functions.vectors import DESCRIPTOR_WIDTH, file_basename
from visterm.operators.assign import Codebook, assign_points, collect_codebooks
from visterm.operators.captions import label_evidence, rank_labels
from visterm.operators.kmeans import minibatch_kmeans
from visterm.operators.labels import distinct_images
from visterm.plans.common import codebook_words, output_dir, valid_points
from visterm.sources.tables import read_table

log = logging.getLogger("visterm")

PEDESTRIAN_CATEGORY = 1


def image_features(spark: SparkSession, tables_dir: str, codebook: str) -> DataFrame:
    """``image_id, file_name, split, features`` for every image with at least one valid descriptor."""
    books = collect_codebooks(spark, codebook_words(spark, tables_dir, codebook))
    ids = [int(x) for x in books[None].ids]
    pts = valid_points(spark, tables_dir).withColumn("base", file_basename("file_name"))
    imgs = distinct_images(read_table(spark, tables_dir, "images"))
    pts = pts.join(imgs.select("image_id", F.col("file_name").alias("base")), "base")
    assigned = assign_points(spark, pts, books)
    words = assigned.groupBy("image_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    hist = words.groupBy("image_id").agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "n"))).alias("m"))
    total = F.aggregate(F.map_values("m"), F.lit(0).cast("long"), lambda a, b: a + b)
    id_array = F.array(*[F.lit(i).cast("long") for i in ids])
    tf = F.transform(id_array, lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)).cast("double") / total)
    means = pts.groupBy("image_id").agg(Summarizer.mean(array_to_vector("vector")).alias("mean"))
    mean = means.select("image_id", F.transform(vector_to_array("mean"), lambda x: x / F.lit(255.0)).alias("mean"))
    feats = hist.select("image_id", tf.alias("tf")).join(mean, "image_id")
    return imgs.join(feats, "image_id").select(
        "image_id", "file_name", "split", array_to_vector(F.concat("tf", "mean")).alias("features")
    )


def truth(spark: SparkSession, tables_dir: str, category: int = PEDESTRIAN_CATEGORY) -> DataFrame:
    cats = read_table(spark, tables_dir, "categories").where(F.col("category_id") == category).select("category_id")
    anns = read_table(spark, tables_dir, "annotations").where(F.col("category_id") == category)
    return anns.join(cats, "category_id", "left_semi").select("image_id").distinct().withColumn("label", F.lit(1.0))


def image_label_classifier(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", out_dir: str | None = None
) -> DataFrame:
    """Score every eligible val image; saves the model and an evaluation table under the output folder."""
    base = output_dir(spark, out_dir, "pedestrian-classifier")
    feats = image_features(spark, tables_dir, codebook)
    labelled = feats.join(truth(spark, tables_dir), "image_id", "left").fillna(0.0, ["label"])
    labelled.write.mode("overwrite").parquet(f"{base}/features")
    data = spark.read.parquet(f"{base}/features")
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "val")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.001).fit(train)
    model.write().overwrite().save(f"{base}/model")
    scored = model.transform(val.drop("label")).select(
        "image_id", "file_name", vector_to_array("probability")[1].alias("score"), (F.col("prediction") == 1.0).alias("predicted")
    )
    scored.write.mode("overwrite").parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    evaluate(spark, scores, val.select("image_id", "label"), f"{base}/evaluation")
    return scores


def evaluate(spark: SparkSession, scores: DataFrame, labels: DataFrame, path: str) -> dict[str, float]:
    """Val ROC AUC and accuracy, written as a one-row table and logged."""
    joined = scores.join(labels, "image_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(
        joined
    )
    acc_row = joined.agg(
        F.avg((F.col("predicted").cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_share"),
        F.count(F.lit(1)).alias("images"),
    ).first()
    metrics = {
        "auc": float(auc),
        "accuracy": float(acc_row["accuracy"] or 0.0),
        "positive_share": float(acc_row["positive_share"] or 0.0),
        "images": int(acc_row["images"]),
    }
    spark.createDataFrame([metrics]).write.mode("overwrite").parquet(path)
    log.info("pedestrian classifier on val: %s", metrics)
    return metrics


#: Points that each learned word should have, at least on average; a small collection gets fewer words.
POINTS_PER_WORD = 8


def caption_new_images(spark: SparkSession, tables_dir: str, words: int = 256, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Suggest super-categories for every image file outside the train split, likelier ones first.

    Learns a codebook and what its words say about each super-category from
    the files of the train split only; no other labels are read.  Without any
    train images, all scores are equal.  The word counts and the model are
    stored under the output folder.
    """
    base = output_dir(spark, out_dir, "captions")
    records = distinct_images(read_table(spark, tables_dir, "images"), ("image_id", "file_name", "split")).where("split = 'train'")
    train = records.select(F.col("file_name").alias("base")).distinct().withColumn("train", F.lit(True))
    points = valid_points(spark, tables_dir).withColumn("base", file_basename("file_name")).join(train, "base", "left")
    points.select("file_name", "pos", "vector", F.coalesce("train", F.lit(False)).alias("train")).write.mode("overwrite").parquet(f"{base}/points")
    points = spark.read.parquet(f"{base}/points")
    known = points.where("train")
    k = min(words, known.count() // POINTS_PER_WORD)
    if k:
        book, _ = minibatch_kmeans(spark, known, k, batch_size=64 * k, steps=5, seed=seed)
    else:
        # One word for all points: it says nothing.
        book = Codebook.from_pairs([(0, [0.0] * DESCRIPTOR_WIDTH)])
    counted = assign_points(spark, points, {None: book}).groupBy("file_name", "train", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    counted.write.mode("overwrite").parquet(f"{base}/words")
    counts = spark.read.parquet(f"{base}/words")

    categories = read_table(spark, tables_dir, "categories").select("category_id", "super_category")
    labels = sorted(r[0] for r in categories.select("super_category").distinct().collect())
    shown = (
        read_table(spark, tables_dir, "annotations").select("image_id", "category_id").join(records, "image_id")
        .join(categories, "category_id").select(F.col("file_name").alias("base"), F.col("super_category").alias("label")).distinct()
    )
    learned = counts.where("train").select("file_name", "cluster_id", "n")
    truth = learned.select("file_name").distinct().withColumn("base", file_basename("file_name")).join(shown, "base").select("file_name", "label")
    evidence, prior = label_evidence(learned, truth, labels)
    evidence.write.mode("overwrite").parquet(f"{base}/evidence")
    prior.write.mode("overwrite").parquet(f"{base}/prior")
    ranked = rank_labels(
        counts.where("not train").select("file_name", "cluster_id", "n"), spark.read.parquet(f"{base}/evidence"), spark.read.parquet(f"{base}/prior")
    )
    return ranked.select("file_name", F.col("label").alias("super_category"), "score", "rank")
