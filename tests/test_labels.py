import glob
import json
import os

import pytest

from oracle import assert_matches_sql
from visterm.plans import labels

CASES = [
    ("build_image_labels", labels.build_image_labels, labels.BUILD_IMAGE_LABELS_SQL),
    ("image_super_category_lists", labels.image_super_category_lists, labels.IMAGE_SUPER_CATEGORY_LISTS_SQL),
    ("image_category_name_lists", labels.image_category_name_lists, labels.IMAGE_CATEGORY_NAME_LISTS_SQL),
    ("distinct_image_categories", labels.distinct_image_categories, labels.DISTINCT_IMAGE_CATEGORIES_SQL),
    ("category_image_counts", labels.category_image_counts, labels.CATEGORY_IMAGE_COUNTS_SQL),
    ("annotation_orphans", labels.annotation_orphans, labels.ANNOTATION_ORPHANS_SQL),
    ("unlabelled_images", labels.unlabelled_images, labels.UNLABELLED_IMAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_label_jobs_match_sql(spark, tables_dir, odd_dir, name, job, sql):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_label_csv_roundtrip_keeps_commas(spark, odd_dir, out_dir):
    df = labels.label_csv_roundtrip(spark, odd_dir, out_dir=f"{out_dir}/csv")
    assert_matches_sql(df, odd_dir, labels.LABEL_CSV_ROUNDTRIP_SQL)
    first = open(sorted(glob.glob(f"{out_dir}/csv/part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert first == "image_path,category_name"


def test_build_image_labels_writes_csv(spark, tables_dir, out_dir):
    facts = labels.build_image_labels(spark, tables_dir, out_dir=out_dir)
    for sub in ("facts", "super_categories", "category_names"):
        assert glob.glob(f"{out_dir}/{sub}/part-*.csv")
    assert facts.count() > 0


def test_documents_that_reuse_ids_do_not_mix(spark, out_dir):
    """Two made-up documents with the same image and category ids for different things."""
    for split, file_name, name, pairs in (
        ("new", "a.png", 'pot, "clay"', [(1, 7), (1, 7), (1, None), (1, 9), (2, 7)]),
        ("old", "b.png", "crème brûlée", [(1, 7), (1, 8)]),
    ):
        categories = [{"id": 7, "supercategory": f"{split} things", "name": name}] + [{"id": 8, "supercategory": "x", "name": "y"}] * (split == "old")
        os.makedirs(f"{out_dir}/docs/split={split}")
        with open(f"{out_dir}/docs/split={split}/d.json", "w") as f:
            json.dump({"images": [{"id": 1, "file_name": file_name}], "categories": categories,
                       "annotations": [{"image_id": i, "category_id": c} for i, c in pairs]}, f)
    got = {tuple(r) for r in labels.label_documents(spark, f"{out_dir}/docs", f"{out_dir}/labels").collect()}
    assert got == {
        ("new", 1, 7, "new things", 'pot, "clay"', "a.png"), ("old", 1, 7, "old things", "crème brûlée", "b.png"), ("old", 1, 8, "x", "y", "b.png")
    }
    lists = labels.read_csv(spark, f"{out_dir}/labels/category_names/split=old", labels.LABEL_LIST_SCHEMA).collect()
    assert [tuple(r) for r in lists] == [("b.png", "crème brûlée,y")]
