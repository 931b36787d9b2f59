import pytest

from oracle import assert_matches_sql
from visterm.plans import archive

CASES = [
    ("list_image_files", archive.list_image_files, archive.LIST_IMAGE_FILES_SQL),
    ("count_archived_images", archive.count_archived_images, archive.COUNT_ARCHIVED_IMAGES_SQL),
    ("first_matching_image", archive.first_matching_image, archive.FIRST_MATCHING_IMAGE_SQL),
    ("duplicate_image_content", archive.duplicate_image_content, archive.DUPLICATE_IMAGE_CONTENT_SQL),
    ("descriptor_coverage_gaps", archive.descriptor_coverage_gaps, archive.DESCRIPTOR_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_file_jobs_match_sql(spark, tables_dir, odd_dir, name, job, sql):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_pack_image_archive(spark, tables_dir, out_dir):
    df = archive.pack_image_archive(spark, tables_dir, out_dir=f"{out_dir}/a", min_partitions=4)
    assert_matches_sql(df, tables_dir, archive.PACK_IMAGE_ARCHIVE_SQL)
    first = df.count()
    # a second run replaces the first rather than adding to it
    again = archive.pack_image_archive(spark, tables_dir, out_dir=f"{out_dir}/a", min_partitions=4)
    assert again.count() == first


def test_upsert_is_idempotent(spark, tables_dir, out_dir):
    df = archive.upsert_image_archive(spark, tables_dir, out_dir=f"{out_dir}/log")
    assert_matches_sql(df, tables_dir, archive.UPSERT_IMAGE_ARCHIVE_SQL)
    again = archive.upsert_image_archive(spark, tables_dir, out_dir=f"{out_dir}/log")
    assert_matches_sql(again, tables_dir, archive.UPSERT_IMAGE_ARCHIVE_SQL)


def test_packing_reports_the_number_of_files(spark, tables_dir, tmp_path):
    packed = archive.pack_image_archive(spark, tables_dir, str(tmp_path / "archive"))
    assert [r["images"] for r in spark.read.parquet(str(tmp_path / "archive-summary")).collect()] == [packed.count()]
