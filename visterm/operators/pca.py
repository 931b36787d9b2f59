"""Two-component principal models of descriptors, and projection onto them.

The model is the top eigenvectors of the descriptors' covariance matrix.  The
covariance is accumulated by MLlib's distributed tree aggregate (width x width
doubles per task), and only the small matrix reaches the driver.  Projection
takes plain dot products with the weights: no mean is subtracted, matching how
the model has always been applied to centroids.  Each weight vector is signed
so that its element of largest magnitude is positive, which makes the model
independent of the eigen-solver's sign choice.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visterm.functions.vectors import dot_literal

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("component", T.IntegerType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType()), False),
        T.StructField("explained_variance", T.DoubleType(), False),
    ]
)


def sign_fixed(weights: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude element is positive."""
    out = weights.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit_pca(spark: SparkSession, points: DataFrame, k: int = 2, vector_col: str = "vector") -> DataFrame:
    """Fit a ``k``-component model on all points; returns the model table."""
    vecs = points.select(array_to_vector(vector_col).alias("features"))
    model = PCA(k=k, inputCol="features").fit(vecs)
    weights = sign_fixed(model.pc.toArray())
    explained = model.explainedVariance.toArray()
    rows = [(j + 1, [float(x) for x in weights[:, j]], float(explained[j])) for j in range(k)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def sample_points(points: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep a point when a hash of (seed, file, pos) falls under ``fraction``.

    The choice depends only on the point, so it is the same whatever the
    partitioning, and it needs no sort or shuffle.
    """
    if fraction >= 1.0:
        return points
    h = F.xxhash64(F.lit(seed), "file_name", "pos")
    u = (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    return points.where(u < F.lit(fraction))


def subspace_angle(a: list[list[float]], b: list[list[float]]) -> float:
    """Largest principal angle between the spans of two sets of orthonormal vectors, in radians."""
    cosines = np.linalg.svd(np.array(a) @ np.array(b).T, compute_uv=False)
    return float(np.arccos(np.clip(cosines.min(), -1.0, 1.0)))


def fit_pca_on_part(
    spark: SparkSession, points: DataFrame, max_angle: float = 0.1, max_variance_error: float = 0.05, share: float = 1 / 16, seed: int = 42
) -> tuple[DataFrame, float]:
    """A model from as small a part of the points as gives the wanted accuracy, and the share it used.

    The part grows fourfold until the models of its two disjoint halves agree:
    their planes within ``max_angle`` radians, and the explained variance of
    each component within ``max_variance_error``.  The model of the whole part
    is closer to the exact one than its halves are to each other.  If no part
    is enough, the model comes from all points.
    """
    while share < 1.0:
        half = F.pmod(F.xxhash64(F.lit(seed + 1), "file_name", "pos"), F.lit(2)).alias("half")
        part = sample_points(points, share, seed).select("vector", half).checkpoint()
        sizes = [r["count"] for r in part.groupBy("half").count().collect()]
        # A covariance needs two rows.
        if len(sizes) == 2 and min(sizes) >= 2:
            a, b = (fit_pca(spark, part.where(F.col("half") == h)).orderBy("component").collect() for h in (0, 1))
            near = all(abs(x["explained_variance"] - y["explained_variance"]) <= max_variance_error * x["explained_variance"] for x, y in zip(a, b))
            if near and subspace_angle([r["weights"] for r in a], [r["weights"] for r in b]) <= max_angle:
                return fit_pca(spark, part), share
        share *= 4
    return fit_pca(spark, points), 1.0


def save_model(model: DataFrame, path: str) -> None:
    model.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def model_weights(model: DataFrame) -> list[list[float]]:
    """Weight vectors ordered by component (a few rows, collected)."""
    return [list(r["weights"]) for r in model.orderBy("component").collect()]


def project(df: DataFrame, weights: list[list[float]], vector_col: str = "centroid") -> DataFrame:
    """Add ``component1`` and ``component2``: dot products with the first two weight vectors."""
    return df.withColumn("component1", dot_literal(vector_col, weights[0])).withColumn(
        "component2", dot_literal(vector_col, weights[1])
    )
