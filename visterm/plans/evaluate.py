"""Reports on newly trained codebooks, from what their fits have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visterm.operators import history as H
from visterm.operators import pca as P
from visterm.plans.common import output_dir, run_concurrently
from visterm.plans.history import descriptor_model, write_report
from visterm.plans.labels import image_super_category_lists
from visterm.plans.training import train_codebook_from_start
from visterm.sources import snapshots as S
from visterm.sources.label_files import read_csv, write_csv

LABEL_LISTS = "image_path string, super_category string"


def snapshot_fit_members(spark: SparkSession, tables_dir: str, codebook: str = "vw-k3", out_dir: str | None = None) -> DataFrame:
    """Train from a stored codebook and list the images of every cluster in every round, with their points there."""
    fit_dir = output_dir(spark, out_dir, f"fit-{codebook}")
    train_codebook_from_start(spark, tables_dir, codebook, fit_dir)
    return S.read_members(spark, fit_dir)


def fit_report(spark: SparkSession, fit_dir: str, labels_csv: str, model_path: str) -> DataFrame:
    """Size, loss, label purity and projected centroid of every cluster in every round of a stored fit.

    Labels come from a CSV of comma-joined lists per image file, and the
    projection from a stored component model, so nothing is trained or fitted.
    """
    occurrences = H.listed_label_occurrences(read_csv(spark, labels_csv, LABEL_LISTS))
    counts = H.member_label_counts(S.read_members(spark, fit_dir), occurrences)
    scored = H.cluster_purity(S.read_fit(spark, fit_dir), counts)
    return P.project(scored, P.model_weights(P.load_model(spark, model_path))).select(
        "iteration", "cluster_id", "cluster_size", "loss", "cluster_purity", "component1", "component2"
    )


def evaluate_trained_codebook(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k8", out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Train from a stored codebook and report every round of the new fit.

    Stores the fit (``fit/``), the label lists (``labels/``) and, unless
    ``model_path`` names one, the component model (``components/``), and
    writes the visual and the analysis report from them, replacing earlier ones.
    """
    base = output_dir(spark, out_dir, f"evaluated-{codebook}")
    model_path = model_path or f"{base}/components"
    run_concurrently(
        lambda: train_codebook_from_start(spark, tables_dir, codebook, f"{base}/fit"),
        lambda: write_csv(image_super_category_lists(spark, tables_dir), f"{base}/labels"),
        lambda: descriptor_model(spark, tables_dir, model_path),
    )
    fit_report(spark, f"{base}/fit", f"{base}/labels", model_path).write.mode("overwrite").parquet(f"{base}/report")
    report = spark.read.parquet(f"{base}/report")
    write_report(spark, report.select("iteration", "cluster_id", "component1", "component2", "cluster_size"), f"{base}/visual")
    write_report(spark, report.select("iteration", "cluster_id", "loss", "cluster_purity"), f"{base}/analysis")
    return report
