"""Search jobs: which visual words does a query image use most?

A query is answered from its descriptors: each is quantized to the nearest
visual word of a stored codebook, hits are counted per word, and words are
ranked by count (ties to the lower cluster id).  Batches of logged requests
are answered in one plan: each distinct (image, codebook) pair is quantized
once, however many requests name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.functions.vectors import is_valid_vector
from visterm.operators.assign import assign_to_codebook
from visterm.operators.descriptors import explode_descriptors
from visterm.operators.search import rank_clusters, result_lines, word_counts
from visterm.plans.common import (
    VALID_POINTS_SQL,
    codebook_words,
    descriptor_sets,
    output_dir,
    run_concurrently,
    smallest_file_with_points,
    squared_distance_sql,
    valid_points,
)
from visterm.sources.tables import read_table
from visterm.sources.text import read_single_text_lines, write_single_text_file


def query_points(spark: SparkSession, tables_dir: str, query_path: str | None) -> DataFrame:
    points = valid_points(spark, tables_dir)
    if query_path is None:
        query_path = smallest_file_with_points(points)
    return points.where(F.col("file_name") == F.lit(query_path))


def rank_query_clusters(
    spark: SparkSession, tables_dir: str, query_path: str | None = None, codebook: str = "vw-k100"
) -> DataFrame:
    """Ranked ``cluster_id, n, rank`` of one query image's descriptors."""
    pts = query_points(spark, tables_dir, query_path)
    assigned = assign_to_codebook(spark, pts, codebook_words(spark, tables_dir, codebook))
    return rank_clusters(word_counts(assigned, []), []).select("cluster_id", "n", "rank")


def write_search_results_text(
    spark: SparkSession,
    tables_dir: str,
    query_path: str | None = None,
    codebook: str = "vw-k100",
    out_dir: str | None = None,
) -> DataFrame:
    """Write one query's ranked words as '(cluster_id, n)' lines in one file.

    Returns ``rank, line`` as read back from the written file.
    """
    ranked = rank_query_clusters(spark, tables_dir, query_path, codebook)
    path = output_dir(spark, out_dir, "search-results")
    write_single_text_file(result_lines(ranked), path, order_by="rank", column="line")
    return read_single_text_lines(spark, path).select(F.col("line_no").alias("rank"), "line")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """``request_id, image_path, codebook`` once per request.

    Rows sharing an id are re-deliveries of one request, so ``distinct`` keeps
    one; it plans as a hash aggregate, and every branch that reads the
    requests shares that one plan and its shuffle.
    """
    return requests.select("request_id", "image_path", "codebook").distinct()


def answer_requests(spark: SparkSession, requests: DataFrame, sets: DataFrame, words: DataFrame) -> DataFrame:
    """Ranked words for every request: ``request_id, cluster_id, n, rank``.

    ``requests`` has ``request_id, image_path, codebook``; ``sets`` are
    distinct descriptor sets; ``words`` has ``codebook, cluster_id, centroid``.
    Only codebooks that some request names are collected and broadcast.
    """
    paths = requests.select(F.col("image_path").alias("file_name")).distinct()
    query_points = explode_descriptors(sets.join(paths, "file_name", "left_semi"))
    return answer_requests_from_points(spark, requests, query_points, words)


def answer_requests_from_points(
    spark: SparkSession, requests: DataFrame, points: DataFrame, words: DataFrame
) -> DataFrame:
    """As :func:`answer_requests`, from valid points ``file_name, pos, vector`` of the query images."""
    reqs = requests.select("request_id", "image_path", "codebook")
    pairs = reqs.select("image_path", "codebook").distinct()
    wanted = pairs.select("codebook").distinct()
    used_words = words.join(wanted, "codebook", "left_semi")
    pts = points.join(pairs, F.col("file_name") == F.col("image_path"))
    assigned = assign_to_codebook(
        spark,
        pts.select("image_path", "codebook", "pos", "vector"),
        used_words,
        by="codebook",
    )
    ranked = rank_clusters(word_counts(assigned, ["image_path", "codebook"]), ["image_path", "codebook"])
    return reqs.join(ranked, ["image_path", "codebook"]).select("request_id", "cluster_id", "n", "rank")


def search_request_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request; writes ``answers/`` and ``unanswered/`` (with the reason)."""
    reqs = distinct_requests(read_table(spark, tables_dir, "search_requests"))
    words = read_table(spark, tables_dir, "visual_words").select("codebook", "cluster_id", "centroid")
    answers = answer_requests(spark, reqs, descriptor_sets(spark, tables_dir), words)
    base = output_dir(spark, out_dir, "request-answers")
    unanswered = search_request_outcomes(spark, tables_dir).where(F.col("outcome") != "answered")
    run_concurrently(
        lambda: answers.write.mode("overwrite").parquet(f"{base}/answers"),
        lambda: unanswered.write.mode("overwrite").parquet(f"{base}/unanswered"),
    )
    return spark.read.parquet(f"{base}/answers")


def trained_codebook_search(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", out_dir: str | None = None
) -> DataFrame:
    """Refine a stored codebook on all descriptors, then answer every request against it.

    The refined fit is written with one snapshot per iteration under
    ``fit/`` and the answers under ``answers/``; each request is answered
    against the refined codebook whatever codebook it names.
    """
    from visterm.operators import kmeans as K
    from visterm.plans.training import codebook_frame, stored_codebook

    base = output_dir(spark, out_dir, "trained-search")
    final, _ = K.fit_lloyd(
        spark, valid_points(spark, tables_dir), stored_codebook(spark, tables_dir, codebook), f"{base}/fit",
        files_colocated=True,
    )
    words = codebook_frame(spark, final).withColumn("codebook", F.lit(codebook))
    reqs = distinct_requests(read_table(spark, tables_dir, "search_requests")).withColumn("codebook", F.lit(codebook))
    answers = answer_requests(spark, reqs, descriptor_sets(spark, tables_dir), words)
    answers.write.mode("overwrite").parquet(f"{base}/answers")
    return spark.read.parquet(f"{base}/answers")


def search_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request with its outcome, delivery count and delay.

    Outcome is ``unknown_codebook``, else ``no_descriptors`` when the image has
    no valid descriptor, else ``answered``.
    """
    raw = read_table(spark, tables_dir, "search_requests")
    # Re-deliveries are copies, so grouping on all columns counts them per id.
    reqs = raw.groupBy("request_id", "codebook", "image_path", "requested_at", "received_at").agg(
        F.count(F.lit(1)).cast("int").alias("delivered")
    )
    known = read_table(spark, tables_dir, "visual_words").select("codebook").distinct().withColumn("_cb", F.lit(True))
    sets = descriptor_sets(spark, tables_dir)
    usable = (
        sets.where(F.exists("features", lambda v: is_valid_vector(v)))
        .select(F.col("file_name").alias("image_path"))
        .distinct()
        .withColumn("_img", F.lit(True))
    )
    joined = reqs.join(known, "codebook", "left").join(usable, "image_path", "left")
    outcome = (
        F.when(F.col("_cb").isNull(), F.lit("unknown_codebook"))
        .when(F.col("_img").isNull(), F.lit("no_descriptors"))
        .otherwise(F.lit("answered"))
    )
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000)).cast("long")
    return joined.select(
        "request_id", "codebook", outcome.alias("outcome"), "delivered", delay.alias("delay_seconds")
    )


_NEAREST_SQL = """
cb AS (SELECT cluster_id, centroid FROM visual_words WHERE codebook = {codebook}
       AND len(centroid) = 128),
q AS (SELECT * FROM pts WHERE file_name = {query}),
d AS (SELECT q.pos, cb.cluster_id, {dist} AS dist2 FROM q, cb),
a AS (SELECT pos, arg_min(cluster_id, (dist2, cluster_id)) AS cluster_id FROM d GROUP BY pos),
c AS (SELECT cluster_id, count(*) AS n FROM a GROUP BY cluster_id)
"""

# Ranked visual words of the smallest query file against codebook vw-k100.
RANK_QUERY_CLUSTERS_SQL = (
    "WITH "
    + VALID_POINTS_SQL
    + ","
    + _NEAREST_SQL.format(
        codebook="'vw-k100'", query="(SELECT min(file_name) FROM pts)", dist=squared_distance_sql("q.vector", "cb.centroid")
    )
    + """
SELECT cluster_id, n, CAST(row_number() OVER (ORDER BY n DESC, cluster_id) AS INTEGER) AS rank FROM c
"""
)

# The same ranking as text lines '(cluster_id, n)'.
WRITE_SEARCH_RESULTS_TEXT_SQL = (
    "WITH "
    + VALID_POINTS_SQL
    + ","
    + _NEAREST_SQL.format(
        codebook="'vw-k100'", query="(SELECT min(file_name) FROM pts)", dist=squared_distance_sql("q.vector", "cb.centroid")
    )
    + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, cluster_id) AS INTEGER) AS rank,
       '(' || cluster_id || ', ' || n || ')' AS line FROM c
"""
)

# Ranked words per distinct request, against the codebook each request names.
SEARCH_REQUEST_BATCH_SQL = (
    "WITH "
    + VALID_POINTS_SQL
    + ","
    + """
r AS (SELECT DISTINCT request_id, image_path, codebook FROM search_requests),
pc AS (SELECT DISTINCT image_path, codebook FROM r),
d AS (
  SELECT pc.image_path, pc.codebook, p.pos, w.cluster_id, """
    + squared_distance_sql("p.vector", "w.centroid")
    + """ AS dist2
  FROM pc JOIN pts p ON p.file_name = pc.image_path
  JOIN visual_words w ON w.codebook = pc.codebook AND len(w.centroid) = 128),
a AS (SELECT image_path, codebook, pos, arg_min(cluster_id, (dist2, cluster_id)) AS cluster_id
      FROM d GROUP BY image_path, codebook, pos),
c AS (SELECT image_path, codebook, cluster_id, count(*) AS n FROM a GROUP BY ALL)
SELECT r.request_id, c.cluster_id, c.n,
       CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY c.n DESC, c.cluster_id) AS INTEGER) AS rank
FROM r JOIN c ON r.image_path = c.image_path AND r.codebook = c.codebook
"""
)

def _trained_search_sql() -> str:
    from visterm.plans.training import lloyd_fit_ctes

    return (
        "WITH "
        + lloyd_fit_ctes("vw-k100")
        + """,
fin AS (SELECT cluster_id, centroid FROM fit WHERE iteration = (SELECT max(iteration) FROM fit)),
r AS (SELECT DISTINCT request_id, image_path FROM search_requests),
q AS (SELECT DISTINCT image_path FROM r),
d AS (SELECT q.image_path, p.pos, w.cluster_id, """
        + squared_distance_sql("p.vector", "w.centroid")
        + """ AS dist2
      FROM q JOIN pts p ON p.file_name = q.image_path, fin w),
a AS (SELECT image_path, pos, arg_min(cluster_id, (dist2, cluster_id)) AS cluster_id FROM d GROUP BY image_path, pos),
c AS (SELECT image_path, cluster_id, count(*) AS n FROM a GROUP BY ALL)
SELECT r.request_id, c.cluster_id, c.n,
       CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY c.n DESC, c.cluster_id) AS INTEGER) AS rank
FROM r JOIN c ON r.image_path = c.image_path
"""
    )


# Requests answered against vw-k100 refined by Lloyd rounds on all descriptors.
TRAINED_CODEBOOK_SEARCH_SQL = _trained_search_sql()

# Outcome, delivery count and delay of every distinct request.
SEARCH_REQUEST_OUTCOMES_SQL = (
    "WITH "
    + VALID_POINTS_SQL
    + """,
r AS (SELECT request_id, any_value(codebook) AS codebook, any_value(image_path) AS image_path,
             CAST(count(*) AS INTEGER) AS delivered,
             any_value(requested_at) AS requested_at, any_value(received_at) AS received_at
      FROM search_requests GROUP BY request_id)
SELECT request_id, codebook,
  CASE WHEN codebook NOT IN (SELECT codebook FROM visual_words) THEN 'unknown_codebook'
       WHEN image_path NOT IN (SELECT file_name FROM pts) THEN 'no_descriptors'
       ELSE 'answered' END AS outcome,
  delivered,
  CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM r
"""
)
