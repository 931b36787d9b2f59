"""Matching the descriptors of two images one by one, to confirm that they show the same thing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from visterm.operators.similar import grid_parts, in_grid
from visterm.session import scratch_path

#: Descriptors of searched images, and of images found, that one task compares, at most about.
PART_POINTS = 500_000


@F.arrow_udf(BinaryType())
def _packed(points: pa.Array) -> pa.Array:
    """The values of each list of vectors in a row: one byte each where all are whole numbers up to 255, else doubles."""
    rows = []
    for sets in points:
        values = sets.values.flatten().to_numpy(zero_copy_only=False)
        whole = np.clip(values, 0, 255).astype(np.uint8)
        rows.append((whole if (whole == values).all() else values).tobytes())
    return pa.array(rows, pa.binary())


def _vectors(packed: bytes, n: int, width: int) -> np.ndarray:
    """The ``n`` vectors of one image."""
    return np.frombuffer(packed, np.uint8 if len(packed) == n * width else np.float64).reshape(n, width).astype(np.float64)


def _nearest_two(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances from each row of ``x`` to its two nearest rows of ``y``, the nearer one first."""
    rough = (y**2).sum(axis=1) - 2 * (x @ y.T)
    two = np.argpartition(rough, 1, axis=1)[:, :2]
    return np.sort(((x[:, None, :] - y[two]) ** 2).sum(axis=2), axis=1)


def _count_matches(percent: int):
    def count(searched: pa.Table, images: pa.Table) -> pa.Table:
        sets = dict(zip(images.column("file_name").to_pylist(), images.select(["packed", "n", "width"]).to_pylist())) if searched.num_rows else {}
        rows = []
        for query in searched.to_pylist():
            own = _vectors(query["packed"], query["n"], query["width"])
            for pair in query["pairs"]:
                matches = 0
                if sets[pair["file_name"]]["n"] > 1:
                    d = _nearest_two(own, _vectors(**sets[pair["file_name"]]))
                    matches = int((10_000 * d[:, 0] < percent**2 * d[:, 1]).sum())
                rows.append((query["image_path"], pair["file_name"], pair["place"], matches))
        columns = zip(*rows) if rows else [[]] * 4
        types = {"image_path": pa.string(), "file_name": pa.string(), "place": pa.int32(), "matches": pa.int64()}
        return pa.table([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))

    return count


def rank_by_matches(pairs: DataFrame, points: DataFrame, percent: int = 80) -> DataFrame:
    """Rank the images ``file_name`` found for each ``image_path`` by their matching descriptors.

    ``pairs`` also has a ``place``, which orders equal counts; ``points`` has
    ``file_name`` and ``vector``, at least one for every image of a pair.  A
    descriptor of ``image_path`` matches if its nearest one in the other image
    is nearer than ``percent`` of the distance to the second nearest.  An image
    with a single descriptor has no second, so nothing matches it.  Returns
    ``image_path, file_name, matches, rank``, one row per pair.

    Descriptors are sent once for each part of images that theirs meets, not
    once per pair.
    """
    spark = points.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    lists = points.groupBy("file_name").agg(F.collect_list("vector").alias("points"))
    images = stored(lists.select("file_name", _packed("points").alias("packed"), F.size("points").alias("n"), F.size(F.col("points")[0]).alias("width")), "image-points")
    searched = stored(images.join(pairs.select(F.col("image_path").alias("file_name")).distinct(), "file_name", "left_semi"), "searched-points")
    size = [(df.agg(F.sum("n")).first()[0] or 0) / PART_POINTS for df in (searched, images)]
    rows, columns = grid_parts(spark, *size)
    cell = ["query_part", "image_part"]

    image_part = F.pmod(F.xxhash64("file_name"), F.lit(columns)).cast("int").alias("image_part")
    found = pairs.groupBy("image_path", image_part).agg(F.collect_list(F.struct("file_name", "place")).alias("pairs"))
    asked = found.join(searched.withColumnRenamed("file_name", "image_path"), "image_path").withColumn(
        "query_part", F.pmod(F.xxhash64("image_path"), F.lit(rows)).cast("int")
    )
    dealt = in_grid(images, "file_name", "image_part", columns, "query_part", rows)
    counted = (
        asked.repartition(4 * rows * columns, *cell).groupBy(*cell).cogroup(dealt.repartition(4 * rows * columns, *cell).groupBy(*cell))
        .applyInArrow(_count_matches(percent), "image_path string, file_name string, place int, matches long")
    )
    order = Window.partitionBy("image_path").orderBy(F.desc("matches"), "place")
    return counted.select("image_path", "file_name", "matches", F.row_number().over(order).alias("rank"))
