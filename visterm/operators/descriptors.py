"""Descriptor sets: de-duplication, validation and flattening into points.

A descriptor set is one row per image: ``file_name`` and ``features``, a list
of fixed-width vectors.  Clustering works on *points*, one row per valid
vector, keyed by ``(file_name, pos)`` where ``pos`` is the vector's index in
its set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visterm.functions.vectors import DESCRIPTOR_WIDTH, is_valid_vector


def named_descriptor_sets(descriptors: DataFrame) -> DataFrame:
    """``file_name, features`` of a descriptors table, which may call the first ``fileName``; repeated rows stay."""
    if "fileName" in descriptors.columns and "file_name" not in descriptors.columns:
        descriptors = descriptors.withColumnRenamed("fileName", "file_name")
    return descriptors.select("file_name", "features")


def distinct_descriptor_sets(descriptors: DataFrame) -> DataFrame:
    """One row per file name.

    Rows sharing a file name are copies of one descriptor set, so the name
    alone decides which rows are repeats.  Keying on the short name is
    cheaper than hashing whole nested vectors as grouping keys (measured
    faster), and the map-side partial step collapses a file repeated many
    times before the shuffle.
    """
    return named_descriptor_sets(descriptors).dropDuplicates(["file_name"])


def explode_descriptors(sets: DataFrame, width: int = DESCRIPTOR_WIDTH) -> DataFrame:
    """One row per valid vector: ``file_name, pos, vector``.

    ``pos`` counts every entry of the set, invalid ones too, so positions may
    skip.  Null or empty sets give nothing.  No shuffle: a narrow generator.
    """
    exploded = sets.select("file_name", F.posexplode("features").alias("pos", "vector"))
    return exploded.where(is_valid_vector("vector", width)).select(
        "file_name", F.col("pos").cast("int").alias("pos"), "vector"
    )


def points_from_descriptors(descriptors: DataFrame, width: int = DESCRIPTOR_WIDTH) -> DataFrame:
    """Valid points of a raw descriptors table, repeated rows counted once."""
    return explode_descriptors(distinct_descriptor_sets(descriptors), width)


def validate_descriptor_sets(sets: DataFrame, width: int = DESCRIPTOR_WIDTH) -> DataFrame:
    """Sets with a problem: ``file_name, problem, n_bad``.

    ``null_features`` and ``empty_features`` have ``n_bad`` 0; ``bad_vectors``
    counts entries that are null, of the wrong width, or hold a null, NaN or
    infinite element.  Sets whose entries are all valid are not listed.
    """
    n_bad = F.size(F.filter("features", lambda v: ~is_valid_vector(v, width)))
    problem = (
        F.when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") == 0, F.lit("empty_features"))
        .when(n_bad > 0, F.lit("bad_vectors"))
    )
    bad_count = F.when(F.col("features").isNull() | (F.size("features") == 0), F.lit(0)).otherwise(n_bad)
    return (
        sets.select("file_name", problem.alias("problem"), bad_count.cast("int").alias("n_bad"))
        .where(F.col("problem").isNotNull())
    )
