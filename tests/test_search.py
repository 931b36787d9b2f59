from pyspark.sql import functions as F

from oracle import assert_matches_sql
from visterm.plans import search


def test_rank_query_clusters_matches_sql(spark, tables_dir):
    df = search.rank_query_clusters(spark, tables_dir)
    assert_matches_sql(df, tables_dir, search.RANK_QUERY_CLUSTERS_SQL)


def test_rank_counts_sum_to_query_points(spark, tables_dir):
    df = search.rank_query_clusters(spark, tables_dir, codebook="vw-k8")
    pts = search.query_points(spark, tables_dir, None).count()
    assert df.agg(F.sum("n")).first()[0] == pts
    ranks = [r["rank"] for r in df.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_unknown_codebook_gives_no_rows(spark, tables_dir):
    assert search.rank_query_clusters(spark, tables_dir, codebook="vw-k999").count() == 0


def test_search_results_text_file(spark, tables_dir, out_dir):
    df = search.write_search_results_text(spark, tables_dir, out_dir=f"{out_dir}/res")
    assert_matches_sql(df, tables_dir, search.WRITE_SEARCH_RESULTS_TEXT_SQL)
    import glob

    parts = [p for p in glob.glob(f"{out_dir}/res/part-*")]
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines == [r["line"] for r in df.orderBy("rank").collect()]


def test_search_request_batch_matches_sql(spark, tables_dir, odd_dir):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(search.search_request_batch(spark, d), d, search.SEARCH_REQUEST_BATCH_SQL)


def test_search_request_outcomes_matches_sql(spark, tables_dir, odd_dir):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(search.search_request_outcomes(spark, d), d, search.SEARCH_REQUEST_OUTCOMES_SQL)


def test_rank_query_clusters_on_odd_rows(spark, odd_dir):
    assert_matches_sql(search.rank_query_clusters(spark, odd_dir), odd_dir, search.RANK_QUERY_CLUSTERS_SQL)
