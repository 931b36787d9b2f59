from oracle import assert_matches_sql
from visterm.plans import labels, search, streams, words
from visterm.sources.keyed_table import current_version, read_keyed


def test_search_request_stream_equals_batch(spark, tables_dir, out_dir):
    df = streams.search_request_stream(spark, tables_dir, out_dir=out_dir)
    assert_matches_sql(df, tables_dir, search.SEARCH_REQUEST_BATCH_SQL)
    # a restart with the same folders answers nothing twice
    again = streams.search_request_stream(spark, tables_dir, out_dir=out_dir)
    assert_matches_sql(again, tables_dir, search.SEARCH_REQUEST_BATCH_SQL)


def test_stream_image_ingest_keeps_latest(spark, odd_dir, out_dir):
    df = streams.stream_image_ingest(spark, odd_dir, out_dir=out_dir)
    sql = streams.STREAM_IMAGE_INGEST_SQL
    assert_matches_sql(df, odd_dir, sql)
    assert_matches_sql(streams.stream_image_ingest(spark, odd_dir, out_dir=out_dir), odd_dir, sql)


def test_stream_word_histograms_equals_batch(spark, odd_dir, out_dir):
    df = streams.stream_word_histograms(spark, odd_dir, out_dir=out_dir)
    assert_matches_sql(df, odd_dir, words.IMAGE_WORD_HISTOGRAMS_SQL)


def test_stream_label_lists_equals_batch(spark, odd_dir, out_dir):
    df = streams.stream_label_lists(spark, odd_dir, out_dir=out_dir)
    assert_matches_sql(df, odd_dir, labels.IMAGE_SUPER_CATEGORY_LISTS_SQL)


def _split_tables(spark, src, dst, streamed, parts=3):
    """Copy the tables, writing ``streamed`` as several files so it arrives in several micro-batches."""
    from pyspark.sql import functions as F

    from visterm.sources.tables import IMAGE_TABLES, read_table, table_path

    for name in IMAGE_TABLES:
        df = read_table(spark, src, name)
        if name == streamed:
            df.withColumn("_part", F.monotonically_increasing_id() % parts).repartition(parts, "_part").drop(
                "_part"
            ).write.parquet(table_path(dst, name))
        else:
            df.write.parquet(table_path(dst, name))


def test_label_lists_across_batches_and_restarts(spark, odd_dir, out_dir):
    import glob

    tables = f"{out_dir}/tables"
    _split_tables(spark, odd_dir, tables, "annotations")
    assert len(glob.glob(f"{tables}/annotations.parquet/part-*")) == 3
    first = streams.stream_label_lists(spark, tables, out_dir=f"{out_dir}/s", files_per_trigger=1)
    assert_matches_sql(first, odd_dir, labels.IMAGE_SUPER_CATEGORY_LISTS_SQL)
    again = streams.stream_label_lists(spark, tables, out_dir=f"{out_dir}/s", files_per_trigger=1)
    assert_matches_sql(again, odd_dir, labels.IMAGE_SUPER_CATEGORY_LISTS_SQL)


def test_request_stream_across_batches_answers_once(spark, odd_dir, out_dir):
    tables = f"{out_dir}/tables"
    _split_tables(spark, odd_dir, tables, "search_requests")
    df = streams.search_request_stream(spark, tables, out_dir=f"{out_dir}/s", files_per_trigger=1)
    assert_matches_sql(df, odd_dir, search.SEARCH_REQUEST_BATCH_SQL)


def test_files_that_wait_together_take_one_batch(spark, odd_dir, out_dir):
    import glob

    for name, job in (("search_requests", streams.search_request_stream), ("annotations", streams.stream_label_lists)):
        _split_tables(spark, odd_dir, f"{out_dir}/{name}/tables", name)
        job(spark, f"{out_dir}/{name}/tables", out_dir=f"{out_dir}/{name}/s")
        assert len(glob.glob(f"{out_dir}/{name}/s/_checkpoint/commits/[0-9]*")) == 1


def test_tables_of_one_row_per_key_across_batches(spark, odd_dir, out_dir):
    for name, job, key, sql in (
        ("image_files", streams.stream_image_ingest, "path", streams.STREAM_IMAGE_INGEST_SQL),
        ("descriptors", streams.stream_word_histograms, "file_name", words.IMAGE_WORD_HISTOGRAMS_SQL),
    ):
        tables, out = f"{out_dir}/{name}/tables", f"{out_dir}/{name}/s"
        _split_tables(spark, odd_dir, tables, name)
        for _ in range(2):
            assert_matches_sql(job(spark, tables, out_dir=out, files_per_trigger=1), odd_dir, sql)
        stored = read_keyed(spark, f"{out}/results")
        assert stored.count() == stored.select(key).distinct().count() > 0
        assert current_version(spark, f"{out}/results").number > 1
