"""Similar images against a comparison of all pairs."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import assert_matches_sql, duck_rows
from visterm.operators import matching
from visterm.operators import similar as S
from visterm.plans import similar, words


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(similar.tfidf_image_similarity(spark, tables), tables, similar.TFIDF_IMAGE_SIMILARITY_SQL)
    assert_matches_sql(similar.codebook_search_quality(spark, tables), tables, similar.CODEBOOK_SEARCH_QUALITY_SQL)
    assert_matches_sql(similar.review_image_labels(spark, tables), tables, similar.REVIEW_IMAGE_LABELS_SQL)
    assert_matches_sql(similar.verify_similar_images(spark, tables), tables, similar.VERIFY_SIMILAR_IMAGES_SQL)


@pytest.mark.parametrize("codebook", ["vw-k100", "vw-k3"])
def test_searches_store_no_pairs(spark, tables_dir, codebook):
    plan = similar.tfidf_image_similarity(spark, tables_dir, codebook)._jdf.queryExecution().toString()
    assert "Join" not in plan


def test_all_codebooks_are_counted_in_one_pass(spark, tables_dir):
    counts = words.codebook_member_counts(spark, tables_dir)
    assert counts._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    got = defaultdict(set)
    for r in counts.collect():
        got[r["codebook"]].add((r["cluster_id"], r["file_name"], r["n"]))
    assert len(got) > 1
    for codebook, rows in got.items():
        assert rows == {tuple(r) for r in words.cluster_member_counts(spark, tables_dir, codebook).collect()}


def test_points_and_images_are_shuffled_no_more_than_needed(spark, tables_dir):
    plan = words.cluster_member_counts(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    rows, columns = S.grid_parts(spark, 0.5, 1.5)
    assert rows * columns == spark.sparkContext.defaultParallelism


def test_common_words_are_split_and_most_pairs_never_met(spark, monkeypatch):
    """Made-up counts: a word that most images share, and rare words in groups of images."""
    monkeypatch.setattr(S, "PART_IMAGES", 50)
    rows = [(f"i{i:04d}", 0, 1) for i in range(600) if i % 7] + [(f"i{i:04d}", 1 + i % 20, 1 + i % 3) for i in range(600)]
    weights = S.word_weights(spark.createDataFrame(rows, "file_name string, cluster_id long, n long")).cache()
    vectors = {}
    for name, word, weight in weights.collect():
        vectors.setdefault(name, {})[word] = weight
    queries = sorted(vectors)[::20]
    got = S.most_similar(weights, spark.createDataFrame([(q,) for q in [*queries, "nowhere"]], "file_name string"), k=4).collect()
    plan = S.most_similar(weights, weights.select("file_name"))._jdf.queryExecution().toString()
    assert "Join" not in plan  # pairs are compared in blocks and never become rows
    want = []
    for q in queries:
        scores = [(-round(sum(w * vectors[o].get(i, 0) for i, w in vectors[q].items()), 6), o) for o in vectors if o != q]
        want += [(q, o, -s, r) for r, (s, o) in enumerate(sorted(x for x in scores if x[0] < 0)[:4], 1)]
    assert sorted((r["image_path"], r["file_name"], r["similarity"], r["rank"]) for r in got) == sorted(want)
    assert S.most_similar(weights.where(F.lit(False)), weights.select("file_name")).count() == 0


def test_images_found_by_many_searches_are_dealt_out(spark, monkeypatch):
    """Made-up points: 40 searches that all find the same image, one of a single point and one without clear matches."""
    monkeypatch.setattr(matching, "PART_POINTS", 40)
    rng = np.random.default_rng(3)
    points = {f"q{i}": rng.integers(0, 9, (5, 4)).astype(float) for i in range(40)}
    points |= {"popular": rng.integers(0, 9, (30, 4)).astype(float), "single": np.zeros((1, 4)), "twins": np.ones((2, 4))}
    rows = [(name, v.tolist()) for name, vs in points.items() for v in vs]
    pairs = [(f"q{i}", other, place) for i in range(40) for place, other in enumerate(("single", "twins", "popular"), 1)]
    ranked = matching.rank_by_matches(
        spark.createDataFrame(pairs, "image_path string, file_name string, place int"), spark.createDataFrame(rows, "file_name string, vector array<double>")
    )
    assert "collect_list(struct(file_name" in ranked._jdf.queryExecution().toString()  # points are sent once for several pairs
    got = ranked.collect()
    want = []
    for i in range(40):
        counts = []
        for place, other in enumerate(("single", "twins", "popular"), 1):
            d = np.sort(((points[f"q{i}"][:, None] - points[other]) ** 2).sum(axis=2), axis=1)
            counts.append((-int((25 * d[:, 0] < 16 * d[:, 1]).sum()) if d.shape[1] > 1 else 0, place, other))
        want += [(f"q{i}", other, -n, rank) for rank, (n, _, other) in enumerate(sorted(counts), 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_image_groups_share_labels(spark, odd_dir):
    tables = f"{data_root()}/sf0.1"
    groups = dict(tuple(r) for r in similar.group_images_by_content(spark, tables).collect())
    _, rows = duck_rows(tables, f"WITH {similar.VALID_POINTS_SQL} SELECT file_name, list(vector ORDER BY vector) FROM pts GROUP BY ALL")
    assert groups.keys() == {r[0] for r in rows} and set(groups.values()) <= set(range(12))
    same = defaultdict(set)
    for name, vectors in rows:
        same[repr(vectors)].add(groups[name])
    assert all(len(g) == 1 for g in same.values())

    _, shown = duck_rows(tables, "SELECT DISTINCT i.file_name, super_category FROM annotations JOIN categories USING (category_id) JOIN images i USING (image_id)")
    labels = defaultdict(set)
    for name, label in shown:
        labels[name].add(label)
    judged = [(g, labels[n.split("/")[-1]]) for n, g in groups.items() if n.split("/")[-1] in labels]
    pairs = [(a[0] == b[0], not a[1].isdisjoint(b[1])) for a, b in combinations(judged, 2)]
    within = [shared for together, shared in pairs if together]
    assert sum(within) / len(within) >= 1.4 * sum(shared for _, shared in pairs) / len(pairs)
    assert {r[1] for r in similar.group_images_by_content(spark, odd_dir, groups=1).collect()} == {0}
