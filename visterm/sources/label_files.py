"""Label files: CSV with a header, and annotation documents in JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting: a field holding a comma, quote or line break is quoted and
# inner quotes are doubled.  Whitespace is written as it is.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", by: tuple[str, ...] = ()) -> None:
    """Write a table as headed CSV files, replacing earlier output by default; rows that differ in ``by`` go to folders of their own."""
    df.write.mode(mode).options(**_CSV_WRITE).partitionBy(*by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`; quoted commas stay in the field."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


# The parts of an annotation document that labelling reads; other fields are ignored.
ANNOTATION_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "images",
            T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("file_name", T.StringType())])),
        ),
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("supercategory", T.StringType()),
                        T.StructField("name", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "annotations",
            T.ArrayType(
                T.StructType([T.StructField("image_id", T.LongType()), T.StructField("category_id", T.LongType())])
            ),
        ),
    ]
)


def read_annotation_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per JSON document file, with a narrow schema and its source path.

    A document is one JSON object per file, so each file is one task; large
    collections should be stored as many document files.  Partition folders
    (``split=val``) become columns.
    """
    docs = spark.read.schema(ANNOTATION_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    return docs.withColumn("source_file", F.col("_metadata.file_path"))


def document_images(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return docs.select(*keep, "source_file", F.inline("images")).select(
        *keep, "source_file", F.col("id").alias("image_id"), F.col("file_name").alias("image_path")
    )


def document_categories(docs: DataFrame) -> DataFrame:
    return docs.select("source_file", F.inline("categories")).select(
        "source_file",
        F.col("id").alias("category_id"),
        F.col("supercategory").alias("super_category"),
        F.col("name").alias("category_name"),
    )


def document_pairs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Image-category pairs of each document whose image is listed in that document.

    Repeats are kept and a null category stays null.
    """
    keep = keep or []
    anns = docs.select(*keep, "source_file", F.inline("annotations"))
    imgs = document_images(docs).select("source_file", "image_id")
    return anns.join(imgs, ["source_file", "image_id"], "left_semi").select(*keep, "image_id", "category_id")


def document_facts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Label facts of every document from its own arrays: ``image_id, category_id, super_category, category_name, image_path``.

    A document's repeated pairs count once.  Pairs of an unknown or null
    category, or of an image that the document doesn't list, give nothing.
    Documents may use the same ids for different images and categories.
    """
    keep = keep or []
    pairs = docs.select(*keep, "source_file", F.inline("annotations")).distinct()
    categories = document_categories(docs).dropDuplicates(["source_file", "category_id"])
    images = document_images(docs).dropDuplicates(["source_file", "image_id"])
    return pairs.join(categories, ["source_file", "category_id"]).join(images, ["source_file", "image_id"]).select(
        *keep, "image_id", "category_id", "super_category", "category_name", "image_path"
    )
