import pytest

from oracle import assert_matches_sql, duck_rows
from visterm.plans import descriptors, search

CASES = [
    ("explode_descriptors", descriptors.explode_descriptors, descriptors.EXPLODE_DESCRIPTORS_SQL),
    ("validate_descriptor_sets", descriptors.validate_descriptor_sets, descriptors.VALIDATE_DESCRIPTOR_SETS_SQL),
    ("parse_vector_text", descriptors.parse_vector_text, descriptors.PARSE_VECTOR_TEXT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_descriptor_jobs_match_sql(spark, tables_dir, odd_dir, name, job, sql):
    for d in (tables_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_vector_text_is_exact(spark, tables_dir, out_dir):
    back = {r["id"]: list(r["vector"]) for r in descriptors.parse_vector_text(spark, tables_dir, out_dir=out_dir).collect()}
    _, rows = duck_rows(tables_dir, descriptors.PARSE_VECTOR_TEXT_SQL)
    assert back == {i: list(v) for i, v in rows}


def test_trained_codebook_search_matches_sql(spark, tables_dir, out_dir):
    df = search.trained_codebook_search(spark, tables_dir, out_dir=out_dir)
    assert_matches_sql(df, tables_dir, search.TRAINED_CODEBOOK_SEARCH_SQL)
