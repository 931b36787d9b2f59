"""Small hand-computed cases: search ties, purity above one, and the PCA sign rule."""

import numpy as np
from pyspark.sql import functions as F

from visterm.operators import history as H
from visterm.operators import pca as P
from visterm.operators.assign import Codebook, assign_points
from visterm.operators.search import rank_clusters, word_counts

FINAL = Codebook.from_pairs([(0, [1.0, 1.0]), (1, [11.0, 11.0]), (2, [21.0, 0.0])], width=2)
TEN_POINTS = [[0, 0], [0, 2], [2, 0], [10, 10], [10, 12], [12, 10], [2, 2], [12, 12], [20, 0], [22, 0]]


def test_search_ties_go_to_lowest_cluster(spark):
    q = [[0.0, 1.0], [11.0, 12.0], [12.0, 11.0], [6.0, 6.0], [19.0, 1.0]]
    pts = spark.createDataFrame([("q.png", i, v) for i, v in enumerate(q)], "file_name string, pos int, vector array<double>")
    assigned = assign_points(spark, pts, {None: FINAL}, width=2)
    ranked = rank_clusters(word_counts(assigned, []), []).orderBy("rank").collect()
    assert [(r["cluster_id"], r["n"], r["rank"]) for r in ranked] == [(0, 2, 1), (1, 2, 2), (2, 1, 3)]


def test_purity_counts_repeats_and_can_exceed_one(spark):
    facts = spark.createDataFrame(
        [
            ("a.jpg", 4, "animal"), ("a.jpg", 3, "animal"), ("b.jpg", 1, "person"), ("b.jpg", 4, "animal"),
            ("c.jpg", 2, "vehicle"), ("d.jpg", 1, "person"), ("e.jpg", 2, "vehicle"),
        ],
        "image_path string, category_id bigint, super_category string",
    )
    rows = [
        ("g", 0, 0, ["x/a.jpg", "x/a.jpg", "x/b.jpg", "x/d.jpg"]),
        ("g", 0, 1, ["x/b.jpg", "x/c.jpg", "x/c.jpg", "x/d.jpg"]),
        ("g", 0, 2, ["x/e.jpg", "x/e.jpg"]),
        ("g", 0, 3, ["x/a.jpg"]),
        ("g", 0, 4, ["x/unlabelled.jpg"]),
    ]
    hist = spark.createDataFrame(rows, "fit string, iteration int, cluster_id bigint, images array<string>").withColumn(
        "cluster_size", F.size("images").cast("long")
    )
    purity = {r["cluster_id"]: r["cluster_purity"] for r in H.cluster_purity(hist, H.cluster_label_counts(hist, facts)).collect()}
    assert abs(purity[0] - 0.875) < 1e-12
    assert abs(purity[1] - 5 / 12) < 1e-12
    assert purity[2] == 1.0 and purity[3] == 2.0 and purity[4] is None


def test_pca_components_sign_and_projection(spark):
    pts = spark.createDataFrame([("p", i, [float(x) for x in v]) for i, v in enumerate(TEN_POINTS)],
                                "file_name string, pos int, vector array<double>")
    model = sorted(P.fit_pca(spark, pts).collect(), key=lambda r: r["component"])
    assert np.allclose(model[0]["weights"], [0.984503, 0.175370], atol=1e-6)
    assert np.allclose(model[1]["weights"], [-0.175370, 0.984503], atol=1e-6)
    assert np.allclose([m["explained_variance"] for m in model], [0.694083, 0.305917], atol=1e-6)
    cents = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in zip(FINAL.ids.tolist(), FINAL.centroids.tolist())],
                                  "cluster_id bigint, centroid array<double>")
    proj = {r["cluster_id"]: (r["component1"], r["component2"]) for r in P.project(cents, P.model_weights(P.fit_pca(spark, pts))).collect()}
    want = {0: (1.159873, 0.809132), 1: (12.758603, 8.900453), 2: (20.674553, -3.682779)}
    for cid, (a, b) in want.items():
        assert abs(proj[cid][0] - a) < 1e-5 and abs(proj[cid][1] - b) < 1e-5
