"""Merging batches into a table of one row per key."""

import pytest
from pyspark.sql import functions as F

from visterm.sources.keyed_table import current_version, merge_keyed, read_keyed


def latest():
    return {"at": F.max("at"), "value": F.max_by("value", "at")}


def batch(spark, *rows):
    return spark.createDataFrame(rows, "name string, at int, value string")


def stored(spark, path):
    rows = [tuple(r) for r in read_keyed(spark, path).select("name", "at", "value").collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return set(rows)


def test_batches_in_any_order_and_again(spark, out_dir):
    path = f"{out_dir}/t"
    assert read_keyed(spark, path) is None
    first, late = batch(spark, ("a", 2, "new"), ("b", 1, "x"), ("b", 1, "x"), (None, 1, "n")), batch(spark, ("a", 1, "old"), ("c", 3, None))
    merge_keyed(first, path, "name", latest())
    merge_keyed(late, path, "name", latest())
    want = {("a", 2, "new"), ("b", 1, "x"), (None, 1, "n"), ("c", 3, None)}
    assert stored(spark, path) == want
    for again in (first, late, first.limit(0)):
        merge_keyed(again, path, "name", latest())
        assert stored(spark, path) == want


def test_only_touched_buckets_are_rewritten_until_the_table_is_split_anew(spark, out_dir):
    path = f"{out_dir}/t"
    many = spark.range(1000).select(F.concat(F.lit("k"), "id").alias("name"), F.lit(1).alias("at"), F.lit("v").alias("value"))
    merge_keyed(many, path, "name", latest(), buckets=8)
    before = current_version(spark, path)
    merge_keyed(batch(spark, ("k5", 2, "w")), path, "name", latest(), buckets=8)
    after = current_version(spark, path)
    assert len(before.folders) == 8 and sum(before.folders[b] != after.folders[b] for b in range(8)) == 1
    merge_keyed(batch(spark, ("k6", 2, "w")), path, "name", latest(), buckets=16)
    assert current_version(spark, path).buckets == 16
    rows = stored(spark, path)
    assert len(rows) == 1000 and {r for r in rows if r[1] == 2} == {("k5", 2, "w"), ("k6", 2, "w")}


def test_a_numbered_batch_is_merged_once_and_a_failed_one_changes_nothing(spark, out_dir):
    path = f"{out_dir}/t"
    total = {"value": F.sum("value")}
    rows = spark.createDataFrame([("a", 1)], "name string, value long")
    for number in (0, 0, 1, 1, 0):
        merge_keyed(rows, path, "name", total, batch=number)
    assert read_keyed(spark, path).first()["value"] == 2
    broken = rows.withColumn("value", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        merge_keyed(broken, path, "name", total, batch=2)
    assert read_keyed(spark, path).first()["value"] == 2
    merge_keyed(rows, path, "name", total, batch=2)
    assert read_keyed(spark, path).first()["value"] == 3
