"""The most similar images by the cosine of their weighted visual words, found without storing pairs.

Searched images and candidates are dealt into parts, and every two parts meet in
one task.  It multiplies blocks of vectors and keeps only the k best of each
searched image, so neither memory nor shuffles grow with the number of pairs.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visterm.session import scratch_path

#: Searched images and candidates that one task compares, at most about.
PART_QUERIES = 32_768
PART_IMAGES = 65_536
#: Searched images and candidates of one matrix product, and elements of one dense block of vectors.
BLOCK_QUERIES = 1_024
BLOCK_IMAGES = 8_192
_BLOCK_ELEMENTS = 1 << 22
#: Similarities are rounded to this many digits.
DIGITS = 6


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read from shared storage by every use."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_weights(counts: DataFrame, *by: str) -> DataFrame:
    """Unit vectors of images, as rows ``file_name, cluster_id, weight``, from counts ``n`` per file and word.

    A word counts for its points times ``ln(images / images with the word)``.
    Words that all images have weigh nothing, and an image with no others has no row.
    Columns ``by`` separate several codebooks, which are weighed on their own.
    """
    words = F.sort_array(F.collect_list(F.struct("cluster_id", "n"))).alias("words")
    packed = _stored(counts.groupBy(*by, "file_name").agg(words), "word-counts")
    images = packed.groupBy(*by).agg(F.count(F.lit(1)).alias("images"))
    entries = packed.select(*by, "file_name", F.inline("words"))
    held = entries.groupBy(*by, "cluster_id").agg(F.count(F.lit(1)).alias("held"))
    # One row per visual word: no more than the codebook, which every task gets anyway.
    rarity = (held.join(images, [*by]) if by else held.crossJoin(images)).select(*by, "cluster_id", F.log(F.col("images") / F.col("held")).alias("idf"))
    raw = entries.join(F.broadcast(rarity), [*by, "cluster_id"]).where("idf > 0")
    vectors = raw.groupBy(*by, "file_name").agg(F.sort_array(F.collect_list(F.struct("cluster_id", (F.col("n") * F.col("idf")).alias("raw")))).alias("e"))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda total, x: total + x["raw"] * x["raw"]))
    return vectors.withColumn("norm", norm).select(*by, "file_name", "norm", F.inline("e")).select(
        *by, "file_name", "cluster_id", (F.col("raw") / F.col("norm")).alias("weight")
    )


def grid_parts(spark: SparkSession, queries: float, images: float, grids: int = 1) -> tuple[int, int]:
    """Parts of searched images and of candidates, from how many of each a task could hold; at least as many tasks in all ``grids`` as cores.

    Every part of the searches is sent all images again, so there are no more parts than that takes.
    """
    image_parts = max(1, ceil(images))
    return max(1, ceil(queries), ceil(spark.sparkContext.defaultParallelism / (image_parts * grids))), image_parts


def in_grid(df: DataFrame, name: str, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Deal rows to ``parts`` by a hash of ``name`` (column ``own``), once for each of the ``others`` parts that they meet."""
    part = F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")
    return df.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


class _Vectors:
    """Sparse vectors of a table of images: word and weight of every entry, image by image."""

    def __init__(self, table: pa.Table):
        lists = [table.column(c).combine_chunks() for c in ("words", "weights")]
        self.first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists[0]).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.words, self.weights = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)

    def dense(self, lo: int, hi: int, words: np.ndarray) -> np.ndarray:
        """Images ``lo`` to ``hi`` as rows of a matrix with one column for each of ``words``, which are sorted."""
        own = slice(self.first[lo], self.first[hi])
        row = np.repeat(np.arange(hi - lo), np.diff(self.first[lo : hi + 1]))
        column = np.minimum(np.searchsorted(words, self.words[own]), len(words) - 1)
        known = words[column] == self.words[own]
        out = np.zeros((hi - lo, len(words)))
        out[row[known], column[known]] = self.weights[own][known]
        return out


def _first_of_rows(row: np.ndarray, score: np.ndarray, image: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each row with the highest scores, equal ones by image."""
    order = np.lexsort((image, -score, row))
    row, score, image = row[order], score[order], image[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], score[kept], image[kept]


def _best_of_part(k: int, by: tuple[str, ...] = ()):
    unit = 10**DIGITS

    def best(key: tuple[pa.Scalar, ...], queries: pa.Table, images: pa.Table) -> pa.Table:
        # In the order of names, an image met later only counts if it is more similar than the k-th so far.
        images = images.sort_by("file_name")
        asked, stored = _Vectors(queries), _Vectors(images)
        itself = pc.fill_null(pc.index_in(queries.column("image_path"), images.column("file_name")), -1).to_numpy()
        rows = min(BLOCK_QUERIES, max(1, _BLOCK_ELEMENTS // max(1, len(np.unique(asked.words)))))
        found = []
        for lo in range(0, queries.num_rows, rows):
            hi = min(lo + rows, queries.num_rows)
            words = np.unique(asked.words[asked.first[lo] : asked.first[hi]])
            own = asked.dense(lo, hi, words)
            held = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
            least = np.full(hi - lo, -1.0)
            step = min(BLOCK_IMAGES, max(1, _BLOCK_ELEMENTS // len(words)))
            for start in range(0, images.num_rows, step):
                end = min(start + step, images.num_rows)
                cosine = own @ stored.dense(start, end, words).T
                met = np.flatnonzero((itself[lo:hi] >= start) & (itself[lo:hi] < end))
                cosine[met, itself[lo:hi][met] - start] = 0
                floor = np.maximum((least + 0.49) / unit, 0)
                if start == 0 and end > k:
                    floor = np.maximum(np.partition(cosine, end - k, axis=1)[:, end - k] - 1 / unit, 0)
                row, column = np.nonzero(cosine > floor[:, None])
                if len(row) == 0:
                    continue
                new = row, np.rint(cosine[row, column] * unit), column + start
                held = _first_of_rows(*(np.concatenate(x) for x in zip(held, new)), k)
                full = np.flatnonzero(np.bincount(held[0], minlength=hi - lo) == k)
                least[full] = held[1][np.searchsorted(held[0], full, side="right") - 1]
            found.append((held[0] + lo, held[1], held[2]))
        row, score, image = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table(
            {name: pa.repeat(value, len(row)) for name, value in zip(by, key)}
            | {"image_path": queries.column("image_path").take(pa.array(row)), "file_name": images.column("file_name").take(pa.array(image)), "similarity": score / unit}
        )

    return best


def most_similar(weights: DataFrame, queries: DataFrame, k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` images most similar to each of ``queries`` (``file_name``): ``image_path, file_name, similarity, rank``.

    ``weights`` holds unit vectors as :func:`word_weights` returns them.  Equal
    similarities, rounded to six digits, are ranked by file name; images of
    similarity 0 are no candidates.  A query without weights has no result.
    Images only meet where they agree in the columns ``by``, which the result has too.
    """
    spark = weights.sparkSession
    entries = F.collect_list(F.struct("cluster_id", "weight"))
    vectors = _stored(
        weights.groupBy(*by, "file_name").agg(entries.alias("e")).select(*by, "file_name", F.col("e.cluster_id").alias("words"), F.col("e.weight").alias("weights")),
        "word-vectors",
    )
    asked = _stored(
        vectors.join(queries.select("file_name").distinct(), "file_name", "left_semi").withColumnRenamed("file_name", "image_path"), "searched-vectors"
    )
    searches, images = (df.groupBy(*by).count().agg(F.max("count"), F.count(F.lit(1))).first() for df in (asked, vectors))
    books = max(1, images[1])
    rows, columns = grid_parts(spark, (searches[0] or 0) / PART_QUERIES, (images[0] or 0) / PART_IMAGES, books)
    cell, tasks = [*by, "query_part", "image_part"], 4 * rows * columns * books
    searched = in_grid(asked, "image_path", "query_part", rows, "image_part", columns).repartition(tasks, *cell)
    dealt = in_grid(vectors, "file_name", "image_part", columns, "query_part", rows).repartition(tasks, *cell)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*by).schema]
    found = searched.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInArrow(
        _best_of_part(k, by), ", ".join([*fields, "image_path string, file_name string, similarity double"])
    )
    best = Window.partitionBy(*by, "image_path").orderBy(F.desc("similarity"), "file_name")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
