"""Column expressions over vectors stored as ``array<double>``.

All of these are built-in Spark expressions, so they run in the JVM next to
the scan and never leave whole-stage code generation for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a local gradient descriptor: 4 x 4 spatial cells x 8 orientations.
DESCRIPTOR_WIDTH = 128

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_vector(v: Column | str, width: int = DESCRIPTOR_WIDTH) -> Column:
    """True for a non-null vector of exactly ``width`` finite, non-null numbers."""
    v = _col(v)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(_INF)))
    return F.coalesce(v.isNotNull() & (F.size(v) == width) & ~bad, F.lit(False))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element differences, accumulated left to right."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def dot_literal(v: Column | str, weights: list[float]) -> Column:
    """Dot product of a vector column with a fixed weight vector."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(_col(v), w, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def file_basename(path: Column | str) -> Column:
    """Text after the last '/' of a path or URI."""
    return F.substring_index(_col(path), "/", -1)


def iteration_number(iteration_dir: Column | str) -> Column:
    """The integer written after 'Iteration-' in a snapshot folder name."""
    return F.regexp_extract(_col(iteration_dir), r"Iteration-(\d+)", 1).cast("int")


def iteration_dir_name(iteration: int) -> str:
    """Folder name of one iteration snapshot: five digits, counting from 0."""
    return f"Iteration-{iteration:05d}"


def series_label(cluster_id: Column | str) -> Column:
    """Chart series name of a cluster, e.g. 'cluster_3'."""
    return F.concat(F.lit("cluster_"), _col(cluster_id).cast("string"))
