"""Nearest-centroid assignment of points to visual words.

The codebook is small next to the points (k vectors against billions), so it
is size-checked, collected once and broadcast; every point is compared with
every centroid inside Arrow batches, one block of centroids after another, and
points never shuffle.

Distances are exact sums of squared differences (not the ``|x|^2 - 2x.c +
|c|^2`` expansion, which loses digits), and on equal distance the lowest
cluster id wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visterm.functions.vectors import DESCRIPTOR_WIDTH, is_valid_vector

# Bytes of centroids that one job may hold on the driver and in each task; about a million words by default.
MAX_CODEBOOK_BYTES_CONF = "visterm.codebook.maxBytes"
DEFAULT_MAX_CODEBOOK_BYTES = 1 << 30
# Elements (rows x centroids x width) of one distance block computed at once.
_BLOCK_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class Codebook:
    """Cluster ids in ascending order and their centroids as a dense matrix."""

    ids: np.ndarray
    centroids: np.ndarray

    @property
    def k(self) -> int:
        return int(self.ids.shape[0])

    @staticmethod
    def from_pairs(pairs: list[tuple[int, list[float]]], width: int = DESCRIPTOR_WIDTH) -> Codebook:
        pairs = sorted(pairs, key=lambda p: p[0])
        ids = np.array([p[0] for p in pairs], dtype=np.int64)
        mat = np.array([p[1] for p in pairs], dtype=np.float64).reshape(len(pairs), width)
        return Codebook(ids, mat)


def max_codebook_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_CODEBOOK_BYTES_CONF, str(DEFAULT_MAX_CODEBOOK_BYTES)))


def collect_codebooks(
    spark: SparkSession,
    words: DataFrame,
    by: str | None = None,
    width: int = DESCRIPTOR_WIDTH,
) -> dict[object, Codebook]:
    """Collect codebooks to the driver, after checking their size.

    ``words`` has ``cluster_id`` and ``centroid`` (and the ``by`` column when
    several codebooks are present).  Malformed centroids are dropped, since a
    null distance would win every comparison.  The size check is the
    bounded collect, which fetches at most one row past the bound.
    """
    cols = ([by] if by else []) + ["cluster_id", "centroid"]
    good = words.select(*cols).where(is_valid_vector("centroid", width)).dropDuplicates(
        ([by] if by else []) + ["cluster_id"]
    )
    # The driver holds every codebook at once; one bounded collect checks and fetches them.
    max_rows = max(1, max_codebook_bytes(spark) // (width * 8))
    rows = good.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"codebooks hold more than {max_rows} centroids, over the bound {MAX_CODEBOOK_BYTES_CONF}")
    grouped: dict[object, list[tuple[int, list[float]]]] = {}
    for row in rows:
        key = row[by] if by else None
        grouped.setdefault(key, []).append((int(row["cluster_id"]), list(row["centroid"])))
    return {key: Codebook.from_pairs(pairs, width) for key, pairs in grouped.items()}


def nearest(points: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid and its exact squared distance, per row."""
    m = points.shape[0]
    best = np.zeros(m, dtype=np.int64)
    best_d = np.full(m, np.inf)
    if m == 0 or book.k == 0:
        return best, best_d
    width = book.centroids.shape[1]
    step_k = max(1, min(book.k, _BLOCK_ELEMENTS // max(1, width)))
    step_m = max(1, _BLOCK_ELEMENTS // max(1, step_k * width))
    for i in range(0, m, step_m):
        x = points[i : i + step_m]
        for j in range(0, book.k, step_k):
            c = book.centroids[j : j + step_k]
            # A matrix product finds the candidates; those within its rounding error of the best are measured exactly.
            squares = (c**2).sum(axis=1)
            rough = squares - 2 * (x @ c.T)
            slack = 1e-9 * (1 + squares.max() + (x**2).sum(axis=1))
            row, col = np.nonzero(rough <= (rough.min(axis=1) + slack)[:, None])
            d = np.full(rough.shape, np.inf)
            d[row, col] = ((x[row] - c[col]) ** 2).sum(axis=1)
            arg = d.argmin(axis=1)
            val = d[np.arange(d.shape[0]), arg]
            better = val < best_d[i : i + step_m]
            best[i : i + step_m][better] = arg[better] + j
            best_d[i : i + step_m][better] = val[better]
    return best, best_d


def _vectors(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(col), width)


def _assign_fn(bc, vector_col: str, by: str | None, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: dict[object, Codebook] = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vecs = _vectors(batch, vector_col, width)
            cid = np.zeros(batch.num_rows, dtype=np.int64)
            dist = np.full(batch.num_rows, np.inf)
            keep = np.zeros(batch.num_rows, dtype=bool)
            if by is None:
                groups = {None: np.arange(batch.num_rows)}
            else:
                keys = batch.column(batch.schema.get_field_index(by)).to_pylist()
                groups = {}
                for i, key in enumerate(keys):
                    groups.setdefault(key, []).append(i)
            for key, idx in groups.items():
                book = books.get(key)
                if book is None or book.k == 0:
                    continue
                idx = np.asarray(idx, dtype=np.int64)
                arg, d = nearest(vecs[idx], book)
                cid[idx] = book.ids[arg]
                dist[idx] = d
                keep[idx] = True
            out = batch.append_column("cluster_id", pa.array(cid)).append_column("dist2", pa.array(dist))
            if not keep.all():
                out = out.filter(pa.array(keep))
            if out.num_rows:
                yield out

    return run


def assign_points(
    spark: SparkSession,
    points: DataFrame,
    books: dict[object, Codebook],
    *,
    vector_col: str = "vector",
    by: str | None = None,
    width: int = DESCRIPTOR_WIDTH,
) -> DataFrame:
    """Add ``cluster_id`` and ``dist2`` to every point with a codebook.

    With ``by``, each point is matched against the codebook named in that
    column; points whose codebook is absent are dropped.
    """
    schema = T.StructType(
        points.schema.fields
        + [T.StructField("cluster_id", T.LongType(), False), T.StructField("dist2", T.DoubleType(), False)]
    )
    bc = spark.sparkContext.broadcast(books)
    return points.mapInArrow(_assign_fn(bc, vector_col, by, width), schema)


def assign_to_codebook(
    spark: SparkSession,
    points: DataFrame,
    words: DataFrame,
    *,
    by: str | None = None,
    width: int = DESCRIPTOR_WIDTH,
) -> DataFrame:
    """Collect the codebook(s) in ``words`` (size-checked) and assign ``points``."""
    books = collect_codebooks(spark, words, by=by, width=width)
    return assign_points(spark, points, books, by=by, width=width)
