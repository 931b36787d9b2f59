"""The pipeline end to end on the smallest tables, and on the odd ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_stages_keep_columns_and_decode(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, tables).cache()
        assert seen.columns == docs.columns
        assert seen.count() > 0.5 * docs.count()
    final = corpus_pipeline.STAGES[-1][1](spark, seen, tables)
    assert final.count() == seen.count()
    assert final.where("not decodes or n_tokens <> size(ids)").count() == 0


def test_stages_take_empty_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_dir).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (2, "a b c d e f g"), (2, "a b c d e f g"), (5, "other words altogether here now ok"), (None, "a b c d e f g")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("extra", F.lit(1))
    got = corpus_pipeline.remove_near_duplicates(spark, df, "").collect()
    assert sorted((r["doc_id"] for r in got), key=str) == [2, 5, None]


def test_stages_leave_extra_columns_alone(spark, tables_dir):
    """Columns named as those a stage may use for itself come back unchanged."""
    names = ["_id", "id", "row", "_turn", "turn", "_copies", "copies", "_lang", "_counts", "counts", "_quality", "quality", "limits", "_repeated", "cut", "words", "_item.no"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    seen = docs.select("*", *[F.concat(F.lit(f"{n}-"), "doc_id").alias(n) for n in names]).repartition(3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, seen = seen, stage(spark, seen, tables_dir).cache()
        assert seen.columns == before.columns
        for n in names:
            assert seen.where(F.col(f"`{n}`") != F.concat(F.lit(f"{n}-"), "doc_id")).count() == 0
    final = corpus_pipeline.STAGES[-1][1](spark, seen, tables_dir)
    assert final.count() == seen.count() > 0
