"""Searching for similar images, and measuring how well codebooks serve it."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.functions.vectors import file_basename
from visterm.operators.matching import rank_by_matches
from visterm.operators.similar import most_similar, word_weights
from visterm.plans.common import VALID_POINTS_SQL, output_dir, squared_distance_sql, valid_points
from visterm.plans.history import facts
from visterm.plans.words import cluster_member_counts, codebook_member_counts
from visterm.sources.tables import read_table


def tfidf_image_similarity(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", k: int = 10) -> DataFrame:
    """For every image that was searched for, the ``k`` images most like it by their weighted visual words."""
    queries = read_table(spark, tables_dir, "search_requests").select(F.col("image_path").alias("file_name"))
    return most_similar(word_weights(cluster_member_counts(spark, tables_dir, codebook)), queries, k)


def codebook_search_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per stored codebook, the share of similar images that have a label in common with the image searched for.

    Images without labels are no queries here, but count as irrelevant where
    they are returned.
    """
    labels = facts(spark, tables_dir).groupBy("image_path").agg(F.collect_set("super_category").alias("labels"))
    queries = read_table(spark, tables_dir, "search_requests").select(F.col("image_path").alias("file_name"))
    found = most_similar(word_weights(codebook_member_counts(spark, tables_dir), "codebook"), queries, k, by=("codebook",))
    named = found.select("codebook", F.col("image_path").alias("query"), file_basename("image_path").alias("image_path"), file_basename("file_name").alias("other"))
    others = labels.toDF("other", "other_labels")
    judged = named.join(labels, "image_path").join(others, "other", "left")
    relevant = F.coalesce(F.arrays_overlap("labels", "other_labels"), F.lit(False)).cast("double")
    precision = judged.groupBy("codebook", "query").agg(F.avg(relevant).alias("precision"))
    scores = precision.groupBy("codebook").agg(F.count(F.lit(1)).alias("queries"), F.avg("precision").alias("mean_precision"))
    books = read_table(spark, tables_dir, "visual_words").select("codebook").distinct()
    return books.join(scores, "codebook", "left").select("codebook", F.coalesce("queries", F.lit(0)).cast("long").alias("queries"), "mean_precision")


def review_image_labels(spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", k: int = 10) -> DataFrame:
    """Labels that the images most like a labelled one call into doubt, one row per image and label.

    A label is ``missing`` where the image lacks it but more than half of its
    ``k`` most similar labelled images have it, and ``unsupported`` where none
    of them shares it.  ``votes`` counts those that have it.  An image without
    similar ones is not judged.
    """
    base = output_dir(spark, None, "label-review")
    weights = word_weights(cluster_member_counts(spark, tables_dir, codebook))
    names = facts(spark, tables_dir).select(F.col("image_path").alias("base"), "super_category").distinct()
    files = weights.select("file_name").distinct().withColumn("base", file_basename("file_name"))
    files.join(names, "base").select("file_name", "super_category").write.parquet(f"{base}/labels")
    labels = spark.read.parquet(f"{base}/labels")
    labelled = labels.select("file_name").distinct()
    most_similar(weights.join(labelled, "file_name"), labelled, k).select("image_path", "file_name").write.parquet(f"{base}/similar")
    similar = spark.read.parquet(f"{base}/similar")

    judged = similar.groupBy("image_path").agg(F.count(F.lit(1)).cast("int").alias("neighbours"))
    votes = similar.join(labels, "file_name").groupBy("image_path", "super_category").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    own = labels.select(F.col("file_name").alias("image_path"), "super_category", F.lit(True).alias("own"))
    finding = F.when(F.col("own").isNull() & (2 * F.col("votes") > F.col("neighbours")), "missing").when(
        F.col("own") & F.col("votes").isNull(), "unsupported"
    )
    return (
        votes.join(own, ["image_path", "super_category"], "full").join(judged, "image_path")
        .select(F.col("image_path").alias("file_name"), "super_category", finding.alias("finding"), F.coalesce("votes", F.lit(0)).alias("votes"), "neighbours")
        .where("finding is not null")
    )


def verify_similar_images(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", k: int = 100, percent: int = 80
) -> DataFrame:
    """The ``k`` most similar images of every image searched for, ranked by how many descriptors find a clear match there.

    A descriptor matches if its nearest one in the other image is nearer than
    ``percent`` of the distance to the second nearest.  Equal counts keep the
    order of the similarity by words.
    """
    similar = tfidf_image_similarity(spark, tables_dir, codebook, k)
    path = f"{output_dir(spark, None, 'matches')}/similar"
    similar.select("image_path", "file_name", F.col("rank").alias("place")).write.parquet(path)
    return rank_by_matches(spark.read.parquet(path), valid_points(spark, tables_dir), percent)


def group_images_by_content(
    spark: SparkSession, tables_dir: str, codebook: str = "vw-k100", groups: int = 12, seed: int = 42
) -> DataFrame:
    """Every image with valid descriptors in one of ``groups`` groups of similar images: ``file_name, group_id``.

    Images are clustered by the direction of their weighted visual words, so
    those with equal descriptors share a group.  Images whose words say
    nothing (all images have them) are put in group 0.
    """
    base = output_dir(spark, None, "image-groups")
    counts = cluster_member_counts(spark, tables_dir, codebook)
    counts.write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    weights = word_weights(counts)
    words = sorted(r[0] for r in counts.select("cluster_id").distinct().collect())
    held = weights.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "weight"))).alias("held"))
    every = F.lit(words).cast("array<bigint>")
    vector = array_to_vector(F.transform(every, lambda w: F.coalesce(F.round(F.try_element_at("held", w), 9), F.lit(0.0))))
    held.select("file_name", "held").write.parquet(f"{base}/weights")
    vectors = spark.read.parquet(f"{base}/weights").select("file_name", vector.alias("features"))
    files = counts.select("file_name").distinct()
    if groups < 2 or vectors.isEmpty():
        return files.select("file_name", F.lit(0).alias("group_id"))
    model = KMeans(k=groups, seed=seed, distanceMeasure="cosine", maxIter=50).fit(vectors)
    placed = model.transform(vectors).select("file_name", F.col("prediction").alias("group_id"))
    return files.join(placed, "file_name", "left").select("file_name", F.coalesce("group_id", F.lit(0)).alias("group_id"))


SEARCHED_SQL = "SELECT image_path FROM search_requests"


def _similar_sql(codebooks: str, asked: str = SEARCHED_SQL, candidates: str = "SELECT file_name FROM pts", k: int = 10) -> str:
    """Similar images of all codebooks that a condition selects, by comparing all pairs of asked images and candidates."""
    return f"""
WITH {VALID_POINTS_SQL},
assigned AS (
  SELECT w.codebook, p.file_name, p.pos, arg_min(w.cluster_id, ({squared_distance_sql("p.vector", "w.centroid")}, w.cluster_id)) AS cluster_id
  FROM pts p CROSS JOIN visual_words w WHERE {codebooks} GROUP BY ALL),
counts AS (SELECT codebook, file_name, cluster_id, count(*) AS n FROM assigned GROUP BY ALL),
totals AS (SELECT codebook, count(DISTINCT file_name) AS files FROM counts GROUP BY ALL),
idf AS (SELECT codebook, cluster_id, ln(any_value(files) / count(*)) AS idf FROM counts JOIN totals USING (codebook) GROUP BY ALL),
raw AS (SELECT codebook, file_name, cluster_id, n * idf AS w FROM counts JOIN idf USING (codebook, cluster_id)),
norms AS (SELECT codebook, file_name, sqrt(sum(w * w)) AS norm FROM raw GROUP BY ALL),
pairs AS (
  SELECT a.codebook, a.file_name AS image_path, b.file_name AS other, sum(a.w * b.w) AS dot
  FROM raw a JOIN raw b ON a.codebook = b.codebook AND a.cluster_id = b.cluster_id AND a.file_name <> b.file_name
  WHERE a.file_name IN ({asked}) AND b.file_name IN ({candidates}) GROUP BY ALL HAVING dot > 0),
cosines AS (
  SELECT p.codebook, image_path, other AS file_name, round(dot / (q.norm * o.norm), 6) AS similarity
  FROM pairs p JOIN norms q ON p.codebook = q.codebook AND image_path = q.file_name
  JOIN norms o ON p.codebook = o.codebook AND other = o.file_name),
best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY codebook, image_path ORDER BY similarity DESC, file_name) AS INTEGER) AS rank
  FROM cosines QUALIFY rank <= {k})"""


# The ten most similar images of every image searched for.
TFIDF_IMAGE_SIMILARITY_SQL = _similar_sql("codebook = 'vw-k100'") + " SELECT image_path, file_name, similarity, rank FROM best"

# Mean share of returned images with a label of the query image, per codebook.
CODEBOOK_SEARCH_QUALITY_SQL = _similar_sql("true") + r""",
labels AS (
  SELECT DISTINCT i.file_name AS name, c.super_category AS label
  FROM annotations a JOIN categories c USING (category_id) JOIN images i USING (image_id)),
judged AS (
  SELECT codebook, image_path, regexp_extract(image_path, '[^/]*$') AS name,
         EXISTS (SELECT 1 FROM labels q JOIN labels o ON q.label = o.label
                 WHERE q.name = regexp_extract(s.image_path, '[^/]*$') AND o.name = regexp_extract(s.file_name, '[^/]*$')) AS relevant
  FROM best s),
scores AS (
  SELECT codebook, image_path, avg(CAST(relevant AS DOUBLE)) AS score FROM judged WHERE name IN (SELECT name FROM labels) GROUP BY ALL)
SELECT b.codebook, CAST(count(image_path) AS BIGINT) AS queries, avg(score) AS mean_precision
FROM (SELECT DISTINCT codebook FROM visual_words) b LEFT JOIN scores USING (codebook) GROUP BY ALL"""


_LABELLED_SQL = r"""SELECT p.file_name FROM pts p JOIN images i ON i.file_name = regexp_extract(p.file_name, '[^/]*$')
  JOIN annotations USING (image_id) JOIN categories USING (category_id)"""

# Labels that the ten most similar labelled images speak for or against.
REVIEW_IMAGE_LABELS_SQL = _similar_sql("codebook = 'vw-k100'", _LABELLED_SQL, _LABELLED_SQL) + r""",
labels AS (
  SELECT DISTINCT p.file_name, c.super_category
  FROM pts p JOIN images i ON i.file_name = regexp_extract(p.file_name, '[^/]*$')
  JOIN annotations USING (image_id) JOIN categories c USING (category_id)),
judged AS (SELECT image_path, CAST(count(*) AS INTEGER) AS neighbours FROM best GROUP BY ALL),
scores AS (
  SELECT j.image_path AS file_name, s.super_category, neighbours,
         EXISTS (SELECT 1 FROM labels l WHERE l.file_name = j.image_path AND l.super_category = s.super_category) AS own,
         CAST((SELECT count(*) FROM best b JOIN labels l USING (file_name)
               WHERE b.image_path = j.image_path AND l.super_category = s.super_category) AS INTEGER) AS votes
  FROM judged j CROSS JOIN (SELECT DISTINCT super_category FROM labels) s)
SELECT file_name, super_category, CASE WHEN own THEN 'unsupported' ELSE 'missing' END AS finding, votes, neighbours
FROM scores WHERE (own AND votes = 0) OR (NOT own AND 2 * votes > neighbours)"""

# Similar images by the number of descriptors whose nearest match is clearly nearer than the second.
VERIFY_SIMILAR_IMAGES_SQL = _similar_sql("codebook = 'vw-k100'", k=100) + f""",
distances AS (
  SELECT b.image_path, b.file_name, b.rank AS place, q.pos, {squared_distance_sql("q.vector", "o.vector")} AS d
  FROM best b JOIN pts q ON q.file_name = b.image_path JOIN pts o ON o.file_name = b.file_name),
two AS (SELECT image_path, file_name, place, pos, min(d, 2) AS d FROM distances GROUP BY ALL),
counted AS (
  SELECT image_path, file_name, place, count(*) FILTER (len(d) = 2 AND 25 * d[1] < 16 * d[2]) AS matches FROM two GROUP BY ALL)
SELECT image_path, file_name, matches,
       CAST(row_number() OVER (PARTITION BY image_path ORDER BY matches DESC, place) AS INTEGER) AS rank
FROM counted"""
