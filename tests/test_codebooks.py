"""Codebooks of any size take the same path, up to one stated bound."""

import numpy as np
import pytest

from visterm.operators import assign
from visterm.plans import words


def test_blocks_of_centroids_give_the_same_words(monkeypatch):
    rng = np.random.default_rng(3)
    points, centroids = rng.integers(0, 4, (300, 6)).astype(float), rng.integers(0, 4, (90, 6)).astype(float)
    book = assign.Codebook(np.arange(90), centroids)
    exact = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    for elements in (1 << 22, 7 * 6):
        monkeypatch.setattr(assign, "_BLOCK_ELEMENTS", elements)
        word, dist = assign.nearest(points, book)
        assert np.array_equal(word, exact.argmin(axis=1)) and np.array_equal(dist, exact.min(axis=1))


def test_codebook_over_the_bound_is_refused(spark, tables_dir):
    spark.conf.set(assign.MAX_CODEBOOK_BYTES_CONF, str(16 * 128 * 8))
    try:
        with pytest.raises(ValueError, match="more than 16 centroids"):
            words.assign_nearest_word(spark, tables_dir)
    finally:
        spark.conf.unset(assign.MAX_CODEBOOK_BYTES_CONF)
