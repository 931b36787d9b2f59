"""Jobs that quantize all descriptors against a stored codebook.

Every job here starts from the same plan: valid points, assigned to their
nearest visual word (broadcast codebook, no shuffle of points), followed by an
aggregate whose partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visterm.functions.vectors import file_basename
from visterm.operators import kmeans as K
from visterm.operators import pca as P
from visterm.operators.ann import assign_grouped
from visterm.operators.assign import assign_points, collect_codebooks
from visterm.operators.descriptors import explode_descriptors, named_descriptor_sets
from visterm.operators.history import image_label_occurrences
from visterm.plans.common import VALID_POINTS_SQL, codebook_words, output_dir, squared_distance_sql, valid_points
from visterm.plans.history import descriptor_model, facts
from visterm.plans.training import stored_codebook
from visterm.session import checkpoint_root
from visterm.sources.tables import read_table


def _assigned_rows(spark: SparkSession, tables_dir: str, codebook: str) -> tuple[DataFrame, list[int]]:
    """As :func:`assigned_points`, with the points of repeated rows repeated; nothing shuffles."""
    books = collect_codebooks(spark, codebook_words(spark, tables_dir, codebook))
    pts = explode_descriptors(named_descriptor_sets(read_table(spark, tables_dir, "descriptors")))
    ids = [int(x) for x in books[None].ids] if None in books else []
    assigned = assign_points(spark, pts, books)
    return assigned.select("file_name", "pos", "cluster_id", "dist2"), ids


def assigned_points(spark: SparkSession, tables_dir: str, codebook: str) -> tuple[DataFrame, list[int]]:
    """``file_name, pos, cluster_id, dist2`` of every point against ``codebook``, and the codebook's ids in order.

    Points are assigned where they are read, and repeats are dropped from the
    narrow result, so vectors never shuffle.
    """
    assigned, ids = _assigned_rows(spark, tables_dir, codebook)
    return assigned.dropDuplicates(["file_name", "pos"]), ids


def load_codebook(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100") -> DataFrame:
    """Ids and centroids of one stored codebook; the member lists are never read."""
    return codebook_words(spark, tables_dir, codebook)


def assign_nearest_word(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100") -> DataFrame:
    a, _ = assigned_points(spark, tables_dir, codebook)
    return a.select("file_name", "pos", "cluster_id", "dist2")


def cluster_sizes(spark: SparkSession, tables_dir: str, codebook: str = "vw-k8") -> DataFrame:
    a, _ = assigned_points(spark, tables_dir, codebook)
    return a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))


def cluster_sse(spark: SparkSession, tables_dir: str, codebook: str = "vw-k8") -> DataFrame:
    a, _ = assigned_points(spark, tables_dir, codebook)
    return a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("sse"))


def cluster_member_counts(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100") -> DataFrame:
    """Inverted index: per visual word, the files whose descriptors fall into it, and how many."""
    return _member_counts(_assigned_rows(spark, tables_dir, codebook)[0])


def codebook_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`cluster_member_counts` for every stored codebook, named in column ``codebook``, in one pass over the points."""
    books = collect_codebooks(spark, read_table(spark, tables_dir, "visual_words"), by="codebook")
    pts = explode_descriptors(named_descriptor_sets(read_table(spark, tables_dir, "descriptors")))
    named = pts.withColumn("codebook", F.explode(F.lit(sorted(books)).cast("array<string>")))
    return _member_counts(assign_points(spark, named, books, by="codebook"), "codebook")


def _member_counts(assigned: DataFrame, *by: str) -> DataFrame:
    """Points per word and file, and per ``by``.  All points of a file meet in one task, so dropping repeats and counting take one shuffle."""
    met = assigned.select(*by, "file_name", "pos", "cluster_id").repartition("file_name")
    return met.dropDuplicates([*by, "file_name", "pos"]).groupBy(*by, "cluster_id", "file_name").agg(F.count(F.lit(1)).alias("n"))


def lloyd_update_step(spark: SparkSession, tables_dir: str, codebook: str = "vw-k8") -> DataFrame:
    """One Lloyd round from a stored codebook: new centroids, sizes and movement."""
    book = stored_codebook(spark, tables_dir, codebook)
    results, _ = K.lloyd_round(spark, K.prepare_points(spark, valid_points(spark, tables_dir)), {"step": book})
    res = results["step"]
    loss = res.loss
    rows = [
        (int(i), [float(x) for x in c], int(n), float(s), loss)
        for i, c, n, s in zip(res.new.ids, res.new.centroids, res.sizes, res.shift2)
    ]
    return spark.createDataFrame(
        rows, "cluster_id bigint, centroid array<double>, cluster_size bigint, shift2 double, loss double"
    )


def image_word_histograms(spark: SparkSession, tables_dir: str, codebook: str = "vw-k8") -> DataFrame:
    """Per file: counts per visual word in ascending id order (0 where none) and the total."""
    a, ids = assigned_points(spark, tables_dir, codebook)
    return histograms(a, ids)


def histograms(assigned: DataFrame, ids: list[int]) -> DataFrame:
    """Bag-of-words vectors from assigned points; each group holds one file's at most k words."""
    per_word = assigned.groupBy("file_name", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_word.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "n"))).alias("m"))
    id_array = F.array(*[F.lit(i).cast("long") for i in ids])
    counts = F.transform(id_array, lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0).cast("long")))
    return per_file.select(
        "file_name", counts.alias("counts"), F.aggregate(F.map_values("m"), F.lit(0).cast("long"), lambda a, b: a + b).alias("total")
    )


def word_document_frequency(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100") -> DataFrame:
    """Per visual word: images containing it and ``ln(N / images)``, null for unused words."""
    a, ids = assigned_points(spark, tables_dir, codebook)
    pairs = a.select("cluster_id", "file_name").distinct()
    per_word = pairs.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("images"))
    # Every valid point lands in some word, so N needs no assignment pass.
    n_files = valid_points(spark, tables_dir).select("file_name").distinct().count() if ids else 0
    words = codebook_words(spark, tables_dir, codebook).select("cluster_id").distinct()
    idf = F.when(F.col("images") > 0, F.log(F.lit(float(n_files)) / F.col("images")))
    return words.join(per_word, "cluster_id", "left").select(
        "cluster_id", F.coalesce("images", F.lit(0)).cast("long").alias("images"), idf.alias("idf")
    )


def approx_word_document_frequency(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", log_entries: int = 14
) -> DataFrame:
    """Per used visual word, an estimate of the images containing it.

    A theta sketch per word keeps up to about ``2 ** log_entries`` file
    hashes: smaller counts are exact, larger ones estimated, all in one pass.
    """
    a, _ = _assigned_rows(spark, tables_dir, codebook)
    images = F.theta_sketch_estimate(F.theta_sketch_agg("file_name", log_entries))
    return a.groupBy("cluster_id").agg(images.cast("long").alias("images_estimate"))


def word_label_profile(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100") -> DataFrame:
    """Per visual word and super-category label: occurrences among its points and their share."""
    a, _ = assigned_points(spark, tables_dir, codebook)
    per_image = a.groupBy("cluster_id", file_basename("file_name").alias("image_path")).agg(F.count(F.lit(1)).alias("n"))
    labels = image_label_occurrences(facts(spark, tables_dir))
    counts = (
        per_image.join(labels, "image_path")
        .groupBy("cluster_id", F.col("label").alias("super_category"))
        .agg(F.sum(F.col("n") * F.col("m")).cast("long").alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("cluster_id"))
    return counts.withColumn("share", F.col("n") / total)


def fit_descriptor_pca(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the two-component model on all valid descriptors, save it and return it as stored."""
    path = output_dir(spark, out_dir, "descriptor-pca")
    P.save_model(P.fit_pca(spark, valid_points(spark, tables_dir)), path)
    return P.load_model(spark, path)


def approx_descriptor_pca(spark: SparkSession, tables_dir: str, max_angle: float = 0.1) -> DataFrame:
    """The two-component model from a part of the descriptors, grown until two halves of it agree within ``max_angle`` radians."""
    checkpoint_root(spark)
    return P.fit_pca_on_part(spark, valid_points(spark, tables_dir), max_angle)[0]


def project_centroids_pca(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", model_path: str | None = None
) -> DataFrame:
    """A codebook's centroids on the component model stored at ``model_path``, or on one fitted on all descriptors."""
    model = descriptor_model(spark, tables_dir, model_path)
    return P.project(codebook_words(spark, tables_dir, codebook), P.model_weights(model)).select(
        "cluster_id", "component1", "component2"
    )


def approx_nearest_word(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", groups: int | None = None) -> DataFrame:
    """Nearest visual word per point through an index of word groups, for codebooks too large to compare with every word."""
    book = collect_codebooks(spark, codebook_words(spark, tables_dir, codebook)).get(None)
    found = assign_grouped(spark, valid_points(spark, tables_dir), book, groups)
    return found.select("file_name", "pos", "cluster_id", "dist2")


def _nearest_sql(codebook: str) -> str:
    return (
        VALID_POINTS_SQL
        + f""",
cb AS (SELECT cluster_id, centroid FROM visual_words WHERE codebook = '{codebook}' AND len(centroid) = 128),
a AS (
  SELECT file_name, pos, any_value(vector) AS vector, arg_min(cluster_id, (d, cluster_id)) AS cluster_id, min(d) AS dist2
  FROM (SELECT p.file_name, p.pos, p.vector, c.cluster_id, {squared_distance_sql("p.vector", "c.centroid")} AS d
        FROM pts p, cb c)
  GROUP BY file_name, pos)"""
    )


# Nearest word of every point in vw-k100, with its squared distance.
ASSIGN_NEAREST_WORD_SQL = "WITH " + _nearest_sql("vw-k100") + " SELECT file_name, pos, cluster_id, dist2 FROM a"

# Points per used word of vw-k8.
CLUSTER_SIZES_SQL = "WITH " + _nearest_sql("vw-k8") + " SELECT cluster_id, count(*) AS n FROM a GROUP BY cluster_id"

# Points and squared error per used word of vw-k8.
CLUSTER_SSE_SQL = (
    "WITH " + _nearest_sql("vw-k8") + " SELECT cluster_id, count(*) AS n, sum(dist2) AS sse FROM a GROUP BY cluster_id"
)

# Inverted index of vw-k100.
CLUSTER_MEMBER_COUNTS_SQL = (
    "WITH " + _nearest_sql("vw-k100") + " SELECT cluster_id, file_name, count(*) AS n FROM a GROUP BY ALL"
)

# One Lloyd round from vw-k8.
LLOYD_UPDATE_STEP_SQL = (
    "WITH "
    + _nearest_sql("vw-k8")
    + """,
m AS (SELECT cluster_id, list(m ORDER BY i) AS centroid, any_value(n) AS n FROM (
        SELECT cluster_id, i, avg(x) AS m, count(*) AS n FROM (
          SELECT cluster_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM a) GROUP BY cluster_id, i)
      GROUP BY cluster_id),
r AS (SELECT c.cluster_id, coalesce(m.centroid, c.centroid) AS centroid, CAST(coalesce(m.n, 0) AS BIGINT) AS cluster_size,
             """
    + squared_distance_sql("c.centroid", "coalesce(m.centroid, c.centroid)")
    + """ AS shift2
      FROM cb c LEFT JOIN m USING (cluster_id))
SELECT cluster_id, centroid, cluster_size, shift2, sum(shift2) OVER () AS loss FROM r"""
)

# Bag-of-words histogram per file against vw-k8.
IMAGE_WORD_HISTOGRAMS_SQL = (
    "WITH "
    + _nearest_sql("vw-k8")
    + """,
f AS (SELECT DISTINCT file_name FROM a),
g AS (SELECT f.file_name, c.cluster_id, (SELECT count(*) FROM a WHERE a.file_name = f.file_name AND a.cluster_id = c.cluster_id) AS n
      FROM f, cb c)
SELECT file_name, list(n ORDER BY cluster_id) AS counts, sum(n) AS total FROM g GROUP BY file_name"""
)

# Images per word of vw-k100 and inverse document frequency.
WORD_DOCUMENT_FREQUENCY_SQL = (
    "WITH "
    + _nearest_sql("vw-k100")
    + """,
w AS (SELECT cluster_id, count(DISTINCT file_name) AS images FROM a GROUP BY cluster_id),
n AS (SELECT count(DISTINCT file_name) AS n FROM a)
SELECT c.cluster_id, CAST(coalesce(w.images, 0) AS BIGINT) AS images,
       CASE WHEN w.images > 0 THEN ln((SELECT n FROM n) / w.images) END AS idf
FROM (SELECT DISTINCT cluster_id FROM cb) c LEFT JOIN w USING (cluster_id)"""
)

# Super-category occurrences and shares per word of vw-k100.
WORD_LABEL_PROFILE_SQL = (
    "WITH "
    + _nearest_sql("vw-k100")
    + """,
facts AS (
  SELECT p.image_id, p.category_id, c.super_category, i.file_name AS image_path
  FROM (SELECT DISTINCT image_id, category_id FROM annotations WHERE category_id IS NOT NULL) p
  JOIN categories c ON c.category_id = p.category_id
  JOIN (SELECT DISTINCT image_id, file_name FROM images) i ON i.image_id = p.image_id),
l AS (SELECT a.cluster_id, f.super_category, count(*) AS n
      FROM a JOIN facts f ON f.image_path = regexp_extract(a.file_name, '[^/]*$') GROUP BY ALL)
SELECT cluster_id, super_category, n, n / sum(n) OVER (PARTITION BY cluster_id) AS share FROM l"""
)

# Ids and centroids of vw-k100.
LOAD_CODEBOOK_SQL = "SELECT cluster_id, centroid FROM visual_words WHERE codebook = 'vw-k100'"

