import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, duck_rows
from visterm.plans import history

CASES = [
    ("read_snapshot_history", history.read_snapshot_history, history.READ_SNAPSHOT_HISTORY_SQL),
    ("snapshot_membership_long", history.snapshot_membership_long, history.SNAPSHOT_MEMBERSHIP_LONG_SQL),
    ("snapshot_convergence_summary", history.snapshot_convergence_summary, history.SNAPSHOT_CONVERGENCE_SUMMARY_SQL),
    ("centroid_shift_per_cluster", history.centroid_shift_per_cluster, history.CENTROID_SHIFT_PER_CLUSTER_SQL),
    ("cluster_label_counts", history.cluster_label_counts, history.CLUSTER_LABEL_COUNTS_SQL),
    ("cluster_analysis_report", history.cluster_analysis_report, history.CLUSTER_ANALYSIS_REPORT_SQL),
    ("loss_chart_series", history.loss_chart_series, history.LOSS_CHART_SERIES_SQL),
    ("purity_chart_series", history.purity_chart_series, history.PURITY_CHART_SERIES_SQL),
    ("distinct_report_frames", history.distinct_report_frames, history.DISTINCT_REPORT_FRAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_jobs_match_sql(spark, tables_dir, odd_dir, name, job, sql):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_chart_series_are_ordered(spark, tables_dir):
    rows = [tuple(r[:3]) for r in history.loss_chart_series(spark, tables_dir).collect()]
    assert rows == sorted(rows)


def _numpy_model(tables_dir):
    from visterm.plans.common import VALID_POINTS_SQL

    _, rows = duck_rows(tables_dir, "WITH " + VALID_POINTS_SQL + " SELECT vector FROM pts")
    x = np.array([r[0] for r in rows], dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        i = np.argmax(np.abs(vecs[:, j]))
        if vecs[i, j] < 0:
            vecs[:, j] *= -1
    return vecs[:, :2], vals[:2] / vals.sum()


def test_visual_report_matches_numpy(spark, tables_dir):
    w, ev = _numpy_model(tables_dir)
    model = history.descriptor_model(spark, tables_dir)
    got = sorted(model.collect(), key=lambda r: r["component"])
    for j, r in enumerate(got):
        assert np.allclose(r["weights"], w[:, j], atol=1e-6)
        assert abs(r["explained_variance"] - ev[j]) < 1e-9
    rep = history.cluster_visual_report(spark, tables_dir).collect()
    _, snaps = duck_rows(tables_dir, "SELECT fit, iteration_dir, cluster_id, centroid, len(images) FROM cluster_snapshots")
    want = {(f, int(d.split("-")[1]), c): (np.dot(v, w[:, 0]), np.dot(v, w[:, 1]), n) for f, d, c, v, n in snaps}
    assert len(rep) == len(want)
    for r in rep:
        c1, c2, n = want[(r["fit"], r["iteration"], r["cluster_id"])]
        assert abs(r["component1"] - c1) < 1e-6 and abs(r["component2"] - c2) < 1e-6 and r["cluster_size"] == n


def test_trajectory_grid_and_bounds(spark, tables_dir):
    frames = history.cluster_trajectory_frames(spark, tables_dir)
    visual = history.cluster_visual_report(spark, tables_dir)
    per_fit = visual.groupBy("fit").agg(
        (F.countDistinct("iteration") * F.countDistinct("cluster_id")).alias("cells")
    )
    assert frames.count() == per_fit.agg(F.sum("cells")).first()[0]
    assert frames.where("component1 IS NOT NULL").count() == visual.count()
    b = history.component_axis_bounds(spark, tables_dir).orderBy("fit").first()
    v = visual.where(F.col("fit") == b["fit"]).agg(F.min("component1"), F.max("component2")).first()
    assert abs(b["x_min"] - (v[0] - 30)) < 1e-9 and abs(b["y_max"] - (v[1] + 30)) < 1e-9


def test_select_report_frame_defaults(spark, tables_dir):
    rows = history.select_report_frame(spark, tables_dir).collect()
    assert len(rows) == 1 and rows[0]["iteration"] == 0
    assert history.select_report_frame(spark, tables_dir, fit="no-such-fit").count() == 0


def test_analyze_cluster_history_writes_reports(spark, tables_dir, out_dir):
    df = history.analyze_cluster_history(spark, tables_dir, out_dir=out_dir)
    assert df.count() == history.history(spark, tables_dir).count()
    assert spark.read.parquet(f"{out_dir}/visual/table").count() == df.count()
    assert spark.read.parquet(f"{out_dir}/analysis/table").count() == df.count()


def test_select_report_frame_equals_visual_row(spark, tables_dir):
    frame = history.select_report_frame(spark, tables_dir, iteration=1).collect()
    assert len(frame) == 1
    r = frame[0]
    visual = history.cluster_visual_report(spark, tables_dir)
    same = visual.where(
        (F.col("fit") == r["fit"]) & (F.col("iteration") == 1) & (F.col("cluster_id") == r["cluster_id"])
    ).collect()
    assert len(same) == 1
    assert abs(same[0]["component1"] - r["component1"]) < 1e-9 and same[0]["cluster_size"] == r["cluster_size"]


def test_reports_refit_the_projection_for_other_tables(spark, tables_dir, odd_dir, out_dir):
    history.analyze_cluster_history(spark, odd_dir, out_dir=out_dir)
    again = {tuple(r) for r in history.analyze_cluster_history(spark, tables_dir, out_dir=out_dir).select("fit", "iteration", "cluster_id", "component1").collect()}
    weights = history.P.model_weights(history.descriptor_model(spark, tables_dir))
    fresh = {(r["fit"], r["iteration"], r["cluster_id"]): r["component1"] for r in history._visual(spark, tables_dir, weights).collect()}
    assert again and all(abs(fresh[f, i, c] - x) < 1e-6 for f, i, c, x in again)
