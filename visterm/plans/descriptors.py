"""Descriptor-table jobs: flattening, validation and the vector text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.operators.descriptors import explode_descriptors as explode
from visterm.operators.descriptors import validate_descriptor_sets as validate
from visterm.operators.ranks import ranked
from visterm.plans.common import VALID_POINTS_SQL, descriptor_sets, output_dir, valid_points
from visterm.sources.text import parse_vector_lines, write_vector_lines


def explode_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated point per descriptor: ``file_name, pos, vector``."""
    return explode(descriptor_sets(spark, tables_dir))


def validate_descriptor_sets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Descriptor sets with a problem, written to a quarantine table and read back."""
    bad = validate(descriptor_sets(spark, tables_dir))
    path = output_dir(spark, out_dir, "descriptor-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def numbered_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points numbered 0, 1, ... by file name then position."""
    places = ranked(valid_points(spark, tables_dir).select("file_name", "pos", "vector"), F.asc("file_name"), F.asc("pos"))
    return places.select(F.col("rank").alias("id"), "vector")


def parse_vector_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid point as an ``id v1 ... v128`` text line, then parse the lines back."""
    path = output_dir(spark, out_dir, "vector-text")
    write_vector_lines(numbered_points(spark, tables_dir), path)
    return parse_vector_lines(spark, path)


# Valid points, one row per descriptor.
EXPLODE_DESCRIPTORS_SQL = "WITH " + VALID_POINTS_SQL + " SELECT file_name, pos, vector FROM pts"

# Descriptor sets with missing, empty or malformed vectors.
VALIDATE_DESCRIPTOR_SETS_SQL = """
WITH sets AS (SELECT DISTINCT file_name, features FROM descriptors),
c AS (SELECT file_name, features,
        len(list_filter(features, lambda f: f IS NULL OR len(f) <> 128
            OR len(list_filter(f, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0)) AS bad
      FROM sets)
SELECT file_name,
  CASE WHEN features IS NULL THEN 'null_features' WHEN len(features) = 0 THEN 'empty_features' ELSE 'bad_vectors' END
    AS problem,
  CAST(CASE WHEN features IS NULL OR len(features) = 0 THEN 0 ELSE bad END AS INTEGER) AS n_bad
FROM c WHERE features IS NULL OR len(features) = 0 OR bad > 0
"""

# Valid points numbered by file name and position.
PARSE_VECTOR_TEXT_SQL = (
    "WITH " + VALID_POINTS_SQL + " SELECT CAST(row_number() OVER (ORDER BY file_name, pos) - 1 AS BIGINT) AS id, vector FROM pts"
)
