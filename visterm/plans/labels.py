"""Label jobs over the annotation collection (images, categories, annotations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visterm.operators import labels as L
from visterm.plans.common import output_dir, run_concurrently
from visterm.sources.label_files import document_facts, read_annotation_documents, read_csv, write_csv
from visterm.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "annotations"),
        read_table(spark, tables_dir, "categories"),
        read_table(spark, tables_dir, "images"),
    )


def label_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_facts(*_tables(spark, tables_dir))


def build_image_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label facts, written with both per-image label lists as headed CSV.

    Writes ``facts/``, ``super_categories/`` and ``category_names/`` under the
    output folder, replacing earlier output.  The facts are computed once
    (``table/``) and both lists are built from that table.  Returns the facts.
    """
    base = output_dir(spark, out_dir, "labels")
    label_facts(spark, tables_dir).write.mode("overwrite").parquet(f"{base}/table")
    facts = spark.read.parquet(f"{base}/table")
    write_csv(facts, f"{base}/facts")
    write_csv(L.image_label_lists(facts, "super_category"), f"{base}/super_categories")
    write_csv(L.image_label_lists(facts, "category_name"), f"{base}/category_names")
    return facts


def label_documents(spark: SparkSession, documents: str, out_dir: str | None = None, by: str = "split") -> DataFrame:
    """Label images straight from annotation documents, each from its own arrays only.

    ``by`` is the partition column of the ``documents`` folder that names a
    document set.  Writes ``facts/``, ``super_categories/`` and
    ``category_names/`` as headed CSV with a folder per set, replacing earlier
    output, and returns the facts.
    """
    base = output_dir(spark, out_dir, "document-labels")
    document_facts(read_annotation_documents(spark, documents), [by]).write.mode("overwrite").parquet(f"{base}/table")
    facts = spark.read.parquet(f"{base}/table")
    run_concurrently(
        lambda: write_csv(facts, f"{base}/facts", by=(by,)),
        lambda: write_csv(L.image_label_lists(facts, "super_category", (by,)), f"{base}/super_categories", by=(by,)),
        lambda: write_csv(L.image_label_lists(facts, "category_name", (by,)), f"{base}/category_names", by=(by,)),
    )
    return facts


def image_super_category_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.image_label_lists(label_facts(spark, tables_dir), "super_category")


def image_category_name_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.image_label_lists(label_facts(spark, tables_dir), "category_name")


def distinct_image_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_image_categories(read_table(spark, tables_dir, "annotations"))


def category_image_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.category_image_counts(
        read_table(spark, tables_dir, "annotations"), read_table(spark, tables_dir, "categories")
    )


def annotation_orphans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotations failing a check, written to a quarantine table and read back."""
    anns, cats, imgs = _tables(spark, tables_dir)
    bad = L.annotation_orphans(anns, imgs, cats)
    path = output_dir(spark, out_dir, "annotation-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unlabelled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    anns, cats, imgs = _tables(spark, tables_dir)
    return L.unlabelled_images(imgs, anns, cats)


LABEL_LIST_SCHEMA = "image_path string, category_name string"


def label_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-image category name lists as headed CSV and read them back."""
    path = output_dir(spark, out_dir, "label-lists")
    write_csv(image_category_name_lists(spark, tables_dir), path)
    return read_csv(spark, path, LABEL_LIST_SCHEMA)


_FACTS_SQL = """
facts AS (
  SELECT p.image_id, p.category_id, c.super_category, c.category_name, i.file_name AS image_path
  FROM (SELECT DISTINCT image_id, category_id FROM annotations WHERE category_id IS NOT NULL) p
  JOIN categories c ON c.category_id = p.category_id
  JOIN (SELECT DISTINCT image_id, file_name FROM images) i ON i.image_id = p.image_id
)"""

# Label facts: distinct known (image, category) pairs with names and file name.
BUILD_IMAGE_LABELS_SQL = "WITH " + _FACTS_SQL + " SELECT * FROM facts"

# Comma-joined super-categories per image file, ordered by category id, repeats kept.
IMAGE_SUPER_CATEGORY_LISTS_SQL = (
    "WITH "
    + _FACTS_SQL
    + """
SELECT image_path, string_agg(super_category, ',' ORDER BY category_id, image_id) AS super_category
FROM facts GROUP BY image_path"""
)

# Comma-joined category names per image file, ordered by category id.
IMAGE_CATEGORY_NAME_LISTS_SQL = (
    "WITH "
    + _FACTS_SQL
    + """
SELECT image_path, string_agg(category_name, ',' ORDER BY category_id, image_id) AS category_name
FROM facts GROUP BY image_path"""
)

LABEL_CSV_ROUNDTRIP_SQL = IMAGE_CATEGORY_NAME_LISTS_SQL

# Distinct annotated (image, category) pairs with a category.
DISTINCT_IMAGE_CATEGORIES_SQL = (
    "SELECT DISTINCT image_id, category_id FROM annotations WHERE category_id IS NOT NULL"
)

# Annotation and distinct image counts per category.
CATEGORY_IMAGE_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT annotation_id, image_id, category_id FROM annotations WHERE category_id IS NOT NULL)
SELECT c.category_id, c.super_category, c.category_name,
       CAST(count(a.annotation_id) AS BIGINT) AS annotations,
       CAST(count(DISTINCT a.image_id) AS BIGINT) AS images
FROM categories c LEFT JOIN a ON a.category_id = c.category_id
GROUP BY c.category_id, c.super_category, c.category_name
"""

# Annotations with no usable category or image, with the first failing check.
ANNOTATION_ORPHANS_SQL = """
WITH a AS (SELECT DISTINCT annotation_id, image_id, category_id FROM annotations)
SELECT annotation_id, image_id, category_id,
  CASE WHEN category_id IS NULL THEN 'null_category'
       WHEN category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown_category'
       WHEN image_id NOT IN (SELECT image_id FROM images) THEN 'unknown_image' END AS problem
FROM a
WHERE category_id IS NULL
   OR category_id NOT IN (SELECT category_id FROM categories)
   OR image_id NOT IN (SELECT image_id FROM images)
"""

# Image records without an annotation of a known category.
UNLABELLED_IMAGES_SQL = """
SELECT DISTINCT image_id, file_name, split FROM images
WHERE image_id NOT IN (
  SELECT a.image_id FROM annotations a JOIN categories c ON a.category_id = c.category_id)
"""
