from pyspark.sql import functions as F
from visterm.operators.assign import Codebook
from visterm.operators.descriptors import explode_descriptors
from visterm.plans import history
from visterm.sources import snapshots as S
from visterm.sources.tables import register_views


def test_snapshot_folders_round_trip(spark, tables_dir, out_dir):
    hist = history.history(spark, tables_dir)
    fit = hist.agg(F.min("fit")).first()[0]
    one = hist.where(F.col("fit") == fit)
    for t in [r[0] for r in one.select("iteration").distinct().collect()]:
        S.write_snapshot_folder(one.where(F.col("iteration") == t), f"{out_dir}/snap", t)
    back = S.read_snapshot_folders(spark, f"{out_dir}/snap")
    want = {(r["iteration"], r["cluster_id"]): (r["cluster_size"], r["loss"]) for r in one.collect()}
    got = {(r["iteration"], r["cluster_id"]): (r["cluster_size"], r["loss"]) for r in back.collect()}
    assert got == want


def test_register_views(spark, tables_dir):
    register_views(spark, tables_dir)
    n = spark.sql("SELECT count(*) FROM categories").first()[0]
    assert n == 48

