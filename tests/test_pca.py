"""Principal models from a part of the points."""

from pyspark.sql import functions as F

from visterm.operators import pca as P


def _points(spark, spread):
    """Points in ten dimensions whose i-th one has standard deviation ``spread[i]``."""
    noise = F.array(*[F.randn(100 + i) * s for i, s in enumerate(spread)])
    return spark.range(0, 40_000, numPartitions=4).select(F.lit("f").alias("file_name"), F.col("id").alias("pos"), noise.alias("vector")).checkpoint()


def _weights(model):
    return P.model_weights(model)


def test_clear_components_need_few_points(spark):
    pts = _points(spark, [40.0, 20.0] + [1.0] * 8)
    model, share = P.fit_pca_on_part(spark, pts)
    exact = P.fit_pca(spark, pts)
    assert share < 1
    assert P.subspace_angle(_weights(model), _weights(exact)) < 0.1


def test_unclear_components_take_all_points(spark):
    pts = _points(spark, [1.0] * 10)
    model, share = P.fit_pca_on_part(spark, pts)
    assert share == 1.0
    assert P.subspace_angle(_weights(model), _weights(P.fit_pca(spark, pts))) < 1e-6
