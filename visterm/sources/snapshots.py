"""Storage of k-means fits: one folder per run, with one snapshot per iteration.

Layout of a fit folder::

    _run/                                     one row: run_id, max_iter (the current run)
    run-<run_id>/Iteration-00000/
        kind=centroids/                       run_id, iteration, cluster_id, centroid, cluster_size, sse, loss
        kind=members/                         iteration, cluster_id, file_name, n
    run-<run_id>/Iteration-00001/...

An iteration is written by one job that commits with a ``_SUCCESS`` marker,
so it is complete exactly when its folder holds one.  A new fit at the same
place gets a folder of its own and replaces all iterations of the earlier one
by pointing ``_run`` to it.  Fits that were made together share one such folder,
whose rows name their ``fit``; ``<folder>/<fit>`` then reads as a folder of that
fit alone.  Codebooks and reports never read member rows they
don't need.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visterm.functions.vectors import iteration_dir_name
from visterm.sources.fs import exists

CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster_id", T.LongType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType()), True),
        T.StructField("cluster_size", T.LongType(), True),
        T.StructField("sse", T.DoubleType(), True),
        T.StructField("loss", T.DoubleType(), True),
    ]
)
MEMBERS_SCHEMA = "iteration int, cluster_id bigint, file_name string, n bigint"
RUN_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType(), False), T.StructField("max_iter", T.IntegerType(), False)]
)


def start_run(spark: SparkSession, fit_dir: str, max_iter: int) -> str:
    """Claim the fit folder for a new run and return its id."""
    run_id = uuid.uuid4().hex
    spark.createDataFrame([(run_id, max_iter)], RUN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{fit_dir}/_run"
    )
    return run_id


def current_run(spark: SparkSession, fit_dir: str) -> tuple[str, int] | None:
    if not exists(spark, f"{fit_dir}/_run/_SUCCESS"):
        return None
    row = spark.read.schema(RUN_SCHEMA).parquet(f"{fit_dir}/_run").first()
    return (row["run_id"], int(row["max_iter"])) if row else None


def iteration_path(fit_dir: str, run_id: str, iteration: int) -> str:
    return f"{fit_dir}/run-{run_id}/{iteration_dir_name(iteration)}"


def write_iteration(fit_dir: str, iteration: int, run_id: str, centroids: DataFrame, members: DataFrame) -> None:
    """Write one iteration's centroid rows and member rows ``cluster_id, file_name, n``, maybe with ``fit``, in one job."""
    fit = [c for c in centroids.columns if c == "fit"]
    cents = centroids.select(*fit, *[F.col(f.name) for f in CENTROIDS_SCHEMA.fields], F.lit("centroids").alias("kind"))
    mems = members.select(
        *fit, F.lit(iteration).cast("int").alias("iteration"), F.col("cluster_id").cast("long").alias("cluster_id"),
        "file_name", F.col("n").cast("long").alias("n"), F.lit("members").alias("kind"),
    )
    both = cents.unionByName(mems, allowMissingColumns=True)
    both.write.mode("overwrite").partitionBy("kind").parquet(iteration_path(fit_dir, run_id, iteration))


def complete_iterations(spark: SparkSession, fit_dir: str, run_id: str, max_iter: int) -> list[int]:
    """Iterations 0, 1, ... of this run whose snapshot committed, stopping at the first gap."""
    committed = []
    for t in range(max_iter):
        if not exists(spark, f"{iteration_path(fit_dir, run_id, t)}/_SUCCESS"):
            break
        committed.append(t)
    return committed


def _place(spark: SparkSession, fit_dir: str) -> tuple[str, str | None, tuple[str, int] | None]:
    """The folder that holds a fit, the fit's name if it shares that folder, and the current run there."""
    parent, _, name = fit_dir.rstrip("/").rpartition("/")
    shared = current_run(spark, parent) if parent else None
    return (parent, unquote(name), shared) if shared else (fit_dir, None, current_run(spark, fit_dir))


def _read(spark: SparkSession, fit_dir: str, kind: str, schema: T.StructType | str, iterations: list[int] | None = None) -> DataFrame:
    """Rows of one kind from the complete iterations of the current run, or from some of them."""
    fit_dir, fit, run = _place(spark, fit_dir)
    complete = complete_iterations(spark, fit_dir, *run) if run else []
    wanted = complete if iterations is None else [t for t in iterations if t in complete]
    paths = [f"{iteration_path(fit_dir, run[0], t)}/kind={kind}" for t in wanted]
    # A fit of no points has no members.
    paths = [p for p in paths if exists(spark, p)]
    none = spark.createDataFrame([], schema)
    if fit is None or not paths:
        return spark.read.schema(schema).parquet(*paths) if paths else none
    return spark.read.parquet(*paths).where(F.col("fit") == fit).select(*none.columns)


def read_fit(spark: SparkSession, fit_dir: str) -> DataFrame:
    """Centroid rows of every complete iteration of the folder's current run."""
    return _read(spark, fit_dir, "centroids", CENTROIDS_SCHEMA)


def read_members(spark: SparkSession, fit_dir: str) -> DataFrame:
    """Member rows ``iteration, cluster_id, file_name, n`` of every complete iteration of the current run."""
    return _read(spark, fit_dir, "members", MEMBERS_SCHEMA)


def read_snapshot_folders(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots stored as one ``Iteration-NNNNN`` Parquet folder per iteration
    (``cluster_id, centroid, images, loss``), typed in one scan.

    The iteration comes from each file's folder name and the loss text is read
    as a double.
    """
    df = spark.read.parquet(f"{path.rstrip('/')}/Iteration-*")
    return df.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"Iteration-(\d+)", 1).cast("int").alias("iteration"),
        "cluster_id",
        "centroid",
        F.col("loss").cast("double").alias("loss"),
        F.size("images").cast("long").alias("cluster_size"),
        "images",
    )


def write_snapshot_folder(snapshot: DataFrame, path: str, iteration: int) -> None:
    """Write one iteration as ``Iteration-NNNNN`` with ``cluster_id, centroid, images, loss`` (loss as text)."""
    snapshot.select(
        "cluster_id", "centroid", "images", F.col("loss").cast("string").alias("loss")
    ).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{iteration_dir_name(iteration)}")


def codebook_at(spark: SparkSession, fit_dir: str, iteration: int | None = None) -> DataFrame:
    """``cluster_id, centroid`` of one iteration of a fit (the last complete one by default); nothing else is read."""
    if iteration is None:
        folder, fit, run = _place(spark, fit_dir)
        complete = complete_iterations(spark, folder, *run) if run else []
        iteration = complete[-1] if complete else 0
        if fit is not None:
            # Of fits made together, some end earlier.
            iteration = read_fit(spark, fit_dir).agg(F.max("iteration")).first()[0] or 0
    return _read(spark, fit_dir, "centroids", CENTROIDS_SCHEMA, [iteration]).select("cluster_id", "centroid")
