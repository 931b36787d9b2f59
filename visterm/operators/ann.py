"""Nearest visual word for large codebooks, comparing each point with few of the words.

The words are divided into groups, each around a pivot that no other pivot is
closer to.  A point first meets the words of its nearest pivot.  Every other
group lies beyond the plane halfway between its pivot and that one, and within
a known radius of its pivot.  Both tell how near its words can be at best, and
a group that can't hold a nearer word than the best one found is skipped.  So
the result is the exact nearest word, and equal distances go to the lowest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visterm.operators.assign import Codebook, _vectors, nearest

#: Words per pivot from which the pivots are placed, and the rounds that place them.
SAMPLE_WORDS = 32
PLACING_ROUNDS = 5


class GroupedCodebook:
    """A codebook in groups around pivots: about twice the square root of its size, unless ``groups`` says how many."""

    def __init__(self, book: Codebook, groups: int | None = None):
        count = min(book.k, groups or max(1, round(2 * book.k**0.5)))
        rng = np.random.default_rng(book.k)
        sample = book.centroids[rng.permutation(book.k)[: count * SAMPLE_WORDS]]
        pivots = np.unique(sample[:count], axis=0)
        for _ in range(PLACING_ROUNDS):
            of, _ = nearest(sample, Codebook(np.arange(len(pivots)), pivots))
            used = np.unique(of)
            pivots = np.unique([sample[of == g].mean(axis=0) for g in used], axis=0)
        of, apart = nearest(book.centroids, Codebook(np.arange(len(pivots)), pivots))
        used = np.unique(of)
        self.pivots = pivots[used]
        members = [np.flatnonzero(of == g) for g in used]
        self.groups = [Codebook(book.ids[m], book.centroids[m]) for m in members]
        self.radius = np.array([apart[m].max() ** 0.5 for m in members])
        self.scale = 1 + (book.centroids**2).sum(axis=1).max()
        self.between = np.sqrt(_squares(self.pivots, self.pivots) + 1e-9 * self.scale)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows, up to rounding."""
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y**2).sum(axis=1), 0)


def nearest_grouped(x: np.ndarray, index: GroupedCodebook) -> tuple[np.ndarray, np.ndarray, int]:
    """The id of the nearest word and its exact squared distance per row, and how many words were compared in all."""
    to_pivot = _squares(x, index.pivots)
    own = to_pivot.argmin(axis=1)
    # Bounds give way by more than the rounding error of the distances they come from.
    slack = 1e-9 * (index.scale + (x**2).sum(axis=1))[:, None]
    beyond = (to_pivot - to_pivot.min(axis=1, keepdims=True) - slack) / (2 * index.between[own])
    outside = np.sqrt(np.maximum(to_pivot - slack, 0)) - index.radius * (1 + 1e-9)
    bound = np.maximum(np.maximum(beyond, outside), 0) ** 2 * (1 - 1e-9)

    ids = np.full(len(x), np.iinfo(np.int64).max)
    best = np.full(len(x), np.inf)
    compared = 0

    def meet(rows: np.ndarray, group: Codebook) -> int:
        at, d = nearest(x[rows], group)
        nearer = (d < best[rows]) | ((d == best[rows]) & (group.ids[at] < ids[rows]))
        ids[rows[nearer]], best[rows[nearer]] = group.ids[at[nearer]], d[nearer]
        return len(rows) * group.k

    for g, group in enumerate(index.groups):
        compared += meet(np.flatnonzero(own == g), group)
    for g, group in enumerate(index.groups):
        compared += meet(np.flatnonzero((own != g) & (bound[:, g] <= best)), group)
    return ids, best, compared


def _assign(bc):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, dist2, _ = nearest_grouped(_vectors(batch, "vector", bc.value.pivots.shape[1]), bc.value)
                yield batch.append_column("cluster_id", pa.array(ids)).append_column("dist2", pa.array(dist2))

    return run


def assign_grouped(
    spark: SparkSession, points: DataFrame, book: Codebook | None, groups: int | None = None
) -> DataFrame:
    """Add the nearest ``cluster_id`` and its exact ``dist2`` to every point; without any words there are no rows."""
    schema = T.StructType(
        points.schema.fields
        + [T.StructField("cluster_id", T.LongType(), False), T.StructField("dist2", T.DoubleType(), False)]
    )
    if book is None or book.k == 0:
        return spark.createDataFrame([], schema)
    return points.mapInArrow(_assign(spark.sparkContext.broadcast(GroupedCodebook(book, groups))), schema)
