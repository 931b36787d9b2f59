import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, duck_rows
from visterm.operators.ann import GroupedCodebook, nearest_grouped
from visterm.operators.assign import Codebook, nearest
from visterm.plans import words
from visterm.plans.common import VALID_POINTS_SQL

CASES = [
    ("assign_nearest_word", words.assign_nearest_word, words.ASSIGN_NEAREST_WORD_SQL),
    ("cluster_sizes", words.cluster_sizes, words.CLUSTER_SIZES_SQL),
    ("cluster_sse", words.cluster_sse, words.CLUSTER_SSE_SQL),
    ("cluster_member_counts", words.cluster_member_counts, words.CLUSTER_MEMBER_COUNTS_SQL),
    ("lloyd_update_step", words.lloyd_update_step, words.LLOYD_UPDATE_STEP_SQL),
    ("image_word_histograms", words.image_word_histograms, words.IMAGE_WORD_HISTOGRAMS_SQL),
    ("word_document_frequency", words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    ("word_label_profile", words.word_label_profile, words.WORD_LABEL_PROFILE_SQL),
    ("load_codebook", words.load_codebook, words.LOAD_CODEBOOK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_word_jobs_match_sql(spark, tables_dir, odd_dir, name, job, sql):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_tie_goes_to_lowest_id(spark, tables_dir):
    a = words.assign_nearest_word(spark, tables_dir, codebook="vw-k4-tie")
    ids = {r[0] for r in a.select("cluster_id").distinct().collect()}
    # clusters 0 and 1 hold the same centroid, so 1 can never win
    assert 1 not in ids


def test_approx_document_frequency_within_bounds(spark, tables_dir):
    exact = {r["cluster_id"]: r["images"] for r in words.word_document_frequency(spark, tables_dir).collect()}
    approx = {r["cluster_id"]: r["images_estimate"] for r in words.approx_word_document_frequency(spark, tables_dir).collect()}
    assert set(approx) == {c for c, n in exact.items() if n > 0}
    for c, est in approx.items():
        if exact[c] < 100:
            assert est == exact[c]
        assert abs(est - exact[c]) <= 0.05 * exact[c]


def test_grouped_words_give_the_exact_nearest(spark, tables_dir, odd_dir):
    for tables in (tables_dir, odd_dir):
        assert_matches_sql(words.approx_nearest_word(spark, tables), tables, words.ASSIGN_NEAREST_WORD_SQL)
    assert words.approx_nearest_word(spark, tables_dir, "no such codebook").count() == 0


def test_large_codebooks_are_mostly_skipped(tables_dir):
    """4,000 words made from descriptors, some of them twice: less than a quarter of the comparisons, and the same words."""
    x, rng = _pts(tables_dir), np.random.default_rng(5)
    centroids = x[rng.integers(0, len(x), 4000)] + rng.normal(0, 4, (4000, x.shape[1]))
    centroids[2000:2100] = centroids[:100]
    book = Codebook(np.arange(4000) * 3, centroids)
    points = np.concatenate([x, centroids[1900:2200]])
    at, dist2 = nearest(points, book)
    ids, found, compared = nearest_grouped(points, GroupedCodebook(book))
    assert (ids == book.ids[at]).all() and (found == dist2).all()
    assert compared < len(points) * book.k / 4


def _pts(tables_dir):
    _, rows = duck_rows(tables_dir, "WITH " + VALID_POINTS_SQL + " SELECT vector FROM pts")
    return np.array([r[0] for r in rows], dtype=float)


def test_pca_model_and_projection(spark, tables_dir, out_dir):
    x = _pts(tables_dir)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order][:, :2]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    model = sorted(words.fit_descriptor_pca(spark, tables_dir, out_dir=out_dir).collect(), key=lambda r: r[0])
    assert [r["component"] for r in model] == [1, 2]
    for j in range(2):
        assert np.allclose(model[j]["weights"], vecs[:, j], atol=1e-6)
    proj = {r[0]: (r[1], r[2]) for r in words.project_centroids_pca(spark, tables_dir).collect()}
    _, cb = duck_rows(tables_dir, "SELECT cluster_id, centroid FROM visual_words WHERE codebook = 'vw-k100'")
    for cid, c in cb:
        assert np.allclose(proj[cid], np.array(c) @ vecs, atol=1e-6)
    approx = sorted(words.approx_descriptor_pca(spark, tables_dir).collect(), key=lambda r: r[0])
    w = np.array([r["weights"] for r in approx]).T
    s = np.linalg.svd(vecs.T @ w, compute_uv=False)
    assert np.arccos(np.clip(s.min(), -1, 1)) < 0.1


def test_vectors_do_not_shuffle_before_assignment(spark, tables_dir):
    for job in (words.cluster_sizes, words.cluster_member_counts, words.image_word_histograms):
        plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
        assert aggregates and not any("features" in line or "vector" in line for line in aggregates)
