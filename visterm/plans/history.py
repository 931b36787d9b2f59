"""Jobs over stored k-means snapshots: history, membership, convergence and reports.

The visual report projects every stored centroid onto the two principal
components of all descriptors; the analysis report scores each cluster by
label purity.  ``analyze_cluster_history`` builds both from one scan of the
snapshots and writes them, replacing earlier reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.operators import history as H
from visterm.operators import pca as P
from visterm.operators.labels import label_facts
from visterm.plans.common import output_dir, run_concurrently, valid_points
from visterm.sources.fs import exists
from visterm.sources.label_files import write_csv
from visterm.sources.tables import read_table


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.typed_history(read_table(spark, tables_dir, "cluster_snapshots"))


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_facts(
        read_table(spark, tables_dir, "annotations"),
        read_table(spark, tables_dir, "categories"),
        read_table(spark, tables_dir, "images"),
    )


def read_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir).select("fit", "iteration", "cluster_id", "centroid", "loss", "cluster_size")


def snapshot_membership_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.membership_long(history(spark, tables_dir))


def snapshot_convergence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.convergence_summary(history(spark, tables_dir))


def centroid_shift_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.centroid_shift(history(spark, tables_dir))


def cluster_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.cluster_label_counts(history(spark, tables_dir), facts(spark, tables_dir))


def _purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = history(spark, tables_dir)
    return H.cluster_purity(hist, H.cluster_label_counts(hist, facts(spark, tables_dir)))


def cluster_analysis_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loss and purity per fit, iteration and cluster; written as Parquet and exported as CSV."""
    report = _purity(spark, tables_dir).select("fit", "iteration", "cluster_id", "loss", "cluster_purity")
    return write_report(spark, report, out_dir, "analysis-report")


def loss_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.chart_series(history(spark, tables_dir), "loss")


def purity_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.chart_series(_purity(spark, tables_dir), "cluster_purity", "purity")


def distinct_report_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.distinct_frames(history(spark, tables_dir))


def descriptor_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the two-component model from ``model_path`` if it exists there, else fit and save it."""
    if model_path and exists(spark, f"{model_path}/_SUCCESS"):
        return P.load_model(spark, model_path)
    model = P.fit_pca(spark, valid_points(spark, tables_dir))
    if model_path:
        P.save_model(model, model_path)
        return P.load_model(spark, model_path)
    return model


def _visual(spark: SparkSession, tables_dir: str, weights: list[list[float]]) -> DataFrame:
    return P.project(history(spark, tables_dir), weights).select(
        "fit", "iteration", "cluster_id", "component1", "component2", "cluster_size"
    )


def cluster_visual_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Projected centroid and size per fit, iteration and cluster; written as Parquet and exported as CSV.

    This and the other projecting jobs load the component model stored at
    ``model_path``; without one they fit it on all descriptors.
    """
    weights = P.model_weights(descriptor_model(spark, tables_dir, model_path))
    return write_report(spark, _visual(spark, tables_dir, weights), out_dir, "visual-report")


def cluster_trajectory_frames(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    weights = P.model_weights(descriptor_model(spark, tables_dir, model_path))
    return H.trajectory_frames(_visual(spark, tables_dir, weights))


def component_axis_bounds(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    weights = P.model_weights(descriptor_model(spark, tables_dir, model_path))
    return H.axis_bounds(_visual(spark, tables_dir, weights))


def select_report_frame(
    spark: SparkSession,
    tables_dir: str,
    fit: str | None = None,
    iteration: int = 0,
    cluster_id: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """One cluster's visual-report row; defaults pick the smallest fit and cluster id."""
    hist = history(spark, tables_dir)
    if fit is None:
        fit = hist.agg(F.min("fit")).first()[0]
    frame = hist.where((F.col("fit") == F.lit(fit)) & (F.col("iteration") == F.lit(iteration)))
    if cluster_id is None:
        cluster_id = frame.agg(F.min("cluster_id")).first()[0]
    if cluster_id is None:
        return frame.limit(0).select("fit", "iteration", "cluster_id", F.lit(None).cast("double").alias("component1"),
                                     F.lit(None).cast("double").alias("component2"), "cluster_size")
    weights = P.model_weights(descriptor_model(spark, tables_dir, model_path))
    one = frame.where(F.col("cluster_id") == F.lit(cluster_id))
    return P.project(one, weights).select("fit", "iteration", "cluster_id", "component1", "component2", "cluster_size")


def analyze_cluster_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Size, purity, loss and projection of every stored cluster; writes both reports.

    The visual report (``visual/``) and the analysis report (``analysis/``)
    are written as Parquet and exported as headed CSV, replacing earlier ones.
    The projection is fitted on the folder's own descriptors, unless
    ``model_path`` names a stored model.
    """
    base = output_dir(spark, out_dir, "cluster-reports")
    model = descriptor_model(spark, tables_dir, model_path)
    weights = P.model_weights(model)
    scored = P.project(_purity(spark, tables_dir), weights).select(
        "fit", "iteration", "cluster_id", "cluster_size", "cluster_purity", "loss", "component1", "component2"
    )
    scored.write.mode("overwrite").parquet(f"{base}/combined")
    combined = spark.read.parquet(f"{base}/combined")
    visual = combined.select("fit", "iteration", "cluster_id", "component1", "component2", "cluster_size")
    analysis = combined.select("fit", "iteration", "cluster_id", "loss", "cluster_purity")
    run_concurrently(
        lambda: write_report(spark, visual, f"{base}/visual"),
        lambda: write_report(spark, analysis, f"{base}/analysis"),
    )
    return combined


def write_report(spark: SparkSession, report: DataFrame, out_dir: str | None, name: str = "report") -> DataFrame:
    """Write a report as Parquet (``table/``) and headed CSV (``csv/``), replacing earlier ones."""
    base = output_dir(spark, out_dir, name)
    report.write.mode("overwrite").parquet(f"{base}/table")
    written = spark.read.parquet(f"{base}/table")
    write_csv(written, f"{base}/csv")
    return written


_HISTORY_SQL = r"""
h AS (
  SELECT fit, CAST(regexp_extract(iteration_dir, 'Iteration-(\d+)', 1) AS INTEGER) AS iteration,
         cluster_id, centroid, CAST(loss AS DOUBLE) AS loss, CAST(len(images) AS BIGINT) AS cluster_size, images
  FROM cluster_snapshots
)"""

_PURITY_SQL = (
    _HISTORY_SQL
    + r""",
facts AS (
  SELECT p.image_id, p.category_id, c.super_category, i.file_name AS image_path
  FROM (SELECT DISTINCT image_id, category_id FROM annotations WHERE category_id IS NOT NULL) p
  JOIN categories c ON c.category_id = p.category_id
  JOIN (SELECT DISTINCT image_id, file_name FROM images) i ON i.image_id = p.image_id
),
m AS (SELECT fit, iteration, cluster_id, regexp_extract(unnest(images), '[^/]*$') AS base FROM h),
lc AS (SELECT m.fit, m.iteration, m.cluster_id, f.super_category AS label, count(*) AS n
       FROM m JOIN facts f ON f.image_path = m.base GROUP BY ALL),
pc AS (SELECT fit, iteration, cluster_id, sum(n) AS occ, count(*) AS dl FROM lc GROUP BY ALL),
pur AS (SELECT h.*, pc.occ / (h.cluster_size * pc.dl) AS cluster_purity
        FROM h LEFT JOIN pc USING (fit, iteration, cluster_id))"""
)

# Typed snapshot history.
READ_SNAPSHOT_HISTORY_SQL = "WITH " + _HISTORY_SQL + " SELECT fit, iteration, cluster_id, centroid, loss, cluster_size FROM h"

# Member lists as counted rows per file.
SNAPSHOT_MEMBERSHIP_LONG_SQL = (
    "WITH "
    + _HISTORY_SQL
    + """, e AS (SELECT fit, iteration, cluster_id, unnest(images) AS file_name FROM h)
SELECT fit, iteration, cluster_id, file_name, count(*) AS n FROM e GROUP BY ALL"""
)

# Per-fit convergence summary.
SNAPSHOT_CONVERGENCE_SUMMARY_SQL = (
    "WITH "
    + _HISTORY_SQL
    + """
SELECT fit, CAST(count(DISTINCT iteration) AS INTEGER) AS iterations, max(iteration) AS last_iteration,
       arg_max(loss, iteration) AS final_loss, arg_max(loss, iteration) = 0 AS converged,
       CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters
FROM h GROUP BY fit"""
)

# Squared centroid movement between consecutive iterations.
CENTROID_SHIFT_PER_CLUSTER_SQL = (
    "WITH "
    + _HISTORY_SQL
    + """
SELECT a.fit, a.iteration, a.cluster_id,
       list_sum(list_transform(list_zip(a.centroid, b.centroid), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS shift2
FROM h a JOIN h b ON a.fit = b.fit AND a.cluster_id = b.cluster_id AND a.iteration = b.iteration + 1"""
)

# Super-category occurrences among each cluster's members.
CLUSTER_LABEL_COUNTS_SQL = "WITH " + _PURITY_SQL + " SELECT fit, iteration, cluster_id, label, n FROM lc"

# Loss and purity per cluster and iteration.
CLUSTER_ANALYSIS_REPORT_SQL = "WITH " + _PURITY_SQL + " SELECT fit, iteration, cluster_id, loss, cluster_purity FROM pur"

# Loss series per cluster.
LOSS_CHART_SERIES_SQL = (
    "WITH " + _HISTORY_SQL + " SELECT fit, 'cluster_' || cluster_id AS series, iteration, loss FROM h"
)

# Purity series per cluster.
PURITY_CHART_SERIES_SQL = (
    "WITH " + _PURITY_SQL + " SELECT fit, 'cluster_' || cluster_id AS series, iteration, cluster_purity AS purity FROM pur"
)

# Distinct iterations and cluster ids of each fit.
DISTINCT_REPORT_FRAMES_SQL = (
    "WITH "
    + _HISTORY_SQL
    + """
SELECT DISTINCT fit, 'iteration' AS axis, CAST(iteration AS BIGINT) AS value FROM h
UNION ALL
SELECT DISTINCT fit, 'cluster' AS axis, cluster_id AS value FROM h"""
)
