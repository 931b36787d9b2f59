"""Image labels from an annotation collection.

A *label fact* is a distinct (image, category) pair whose category and image
are both known, carrying the category's names and the image's file name.
Per-image label lists are the comma-joined names of an image's facts, ordered
by category id; they feed the purity measure of cluster reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_image_categories(annotations: DataFrame) -> DataFrame:
    """Distinct ``(image_id, category_id)`` with a non-null category; nothing joined."""
    return (
        annotations.where(F.col("category_id").isNotNull())
        .select("image_id", "category_id")
        .dropDuplicates(["image_id", "category_id"])
    )


def distinct_images(images: DataFrame, columns: tuple[str, ...] = ("image_id", "file_name", "split")) -> DataFrame:
    """One row per image id, with ``columns``.

    Rows sharing an id are copies, so ``distinct`` over the wanted columns
    keeps one of each; with grouping keys only it is a hash aggregate, and
    every use of the same columns shares one plan.
    """
    return images.select(*columns).distinct()


def label_facts(annotations: DataFrame, categories: DataFrame, images: DataFrame) -> DataFrame:
    """``image_id, category_id, super_category, category_name, image_path``.

    The pair table is reduced before any join.  ``categories`` is a fixed
    lookup that AQE broadcasts from its measured size; ``images`` grows with
    the corpus and joins by shuffle when it is large.
    """
    pairs = distinct_image_categories(annotations)
    cats = categories.select("category_id", "super_category", "category_name")
    imgs = distinct_images(images, ("image_id", "file_name")).withColumnRenamed("file_name", "image_path")
    return pairs.join(cats, "category_id").join(imgs, "image_id").select(
        "image_id", "category_id", "super_category", "category_name", "image_path"
    )


def _joined(label: str) -> Column:
    ordered = F.sort_array(F.collect_list(F.struct("category_id", "image_id", label)))
    return F.array_join(F.transform(ordered, lambda s: s[label]), ",")


def image_label_lists(facts: DataFrame, label: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Per image file, ``label`` of each fact joined with ',' by category id then image id.

    Facts that differ in ``by`` make lists of their own.  A group holds one
    image file's facts, bounded by the number of categories.
    """
    return facts.groupBy(*by, "image_path").agg(_joined(label).alias(label))


def category_image_counts(annotations: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: distinct annotations and distinct images carrying it; 0 and 0 when none."""
    # Rows sharing an annotation id are copies: distinct over the used columns keeps one.
    anns = annotations.where(F.col("category_id").isNotNull()).select("annotation_id", "image_id", "category_id").distinct()
    per_cat = anns.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("annotations"), F.countDistinct("image_id").alias("images")
    )
    return (
        categories.select("category_id", "super_category", "category_name")
        .join(per_cat, "category_id", "left")
        .select(
            "category_id",
            "super_category",
            "category_name",
            F.coalesce("annotations", F.lit(0)).cast("long").alias("annotations"),
            F.coalesce("images", F.lit(0)).cast("long").alias("images"),
        )
    )


def annotation_orphans(annotations: DataFrame, images: DataFrame, categories: DataFrame) -> DataFrame:
    """Annotations no label can come from, with the first failing check."""
    anns = annotations.select("annotation_id", "image_id", "category_id").distinct()
    cats = categories.select("category_id", F.lit(True).alias("_cat"))
    imgs = images.select("image_id").distinct().withColumn("_img", F.lit(True))
    checked = anns.join(cats, "category_id", "left").join(imgs, "image_id", "left")
    problem = (
        F.when(F.col("category_id").isNull(), F.lit("null_category"))
        .when(F.col("_cat").isNull(), F.lit("unknown_category"))
        .when(F.col("_img").isNull(), F.lit("unknown_image"))
    )
    return checked.select("annotation_id", "image_id", "category_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def unlabelled_images(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> DataFrame:
    """Image records with no annotation of a known category."""
    labelled = (
        annotations.where(F.col("category_id").isNotNull())
        .select("image_id", "category_id")
        .join(categories.select("category_id"), "category_id", "left_semi")
        .select("image_id")
    )
    return distinct_images(images).join(labelled, "image_id", "left_anti")
