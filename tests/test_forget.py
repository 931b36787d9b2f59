"""Fits without deleted images, against Lloyd rounds in NumPy."""

import numpy as np
import pytest

from oracle import duck_rows
from visterm.plans.common import VALID_POINTS_SQL
from visterm.plans.forget import forget_deleted_images
from visterm.sources import snapshots as S

LAST = """last AS (
  SELECT * FROM cluster_snapshots
  QUALIFY CAST(regexp_extract(iteration_dir, 'Iteration-(\\d+)', 1) AS INT) = max(CAST(regexp_extract(iteration_dir, 'Iteration-(\\d+)', 1) AS INT)) OVER (PARTITION BY fit))"""


def refit(points, centroids):
    """Up to ten rounds; returns the last centroids and sizes."""
    for _ in range(10):
        nearest = ((points[:, None, :] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        done, centroids = (moved == centroids).all(), moved
        if done:
            break
    return centroids, np.bincount(nearest, minlength=len(centroids))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_fits_go_on_without_deleted_images(spark, request, out_dir, folder):
    tables = request.getfixturevalue(folder)
    _, words = duck_rows(tables, f"WITH {LAST} SELECT DISTINCT fit, cluster_id, centroid FROM last ORDER BY fit, cluster_id")
    _, rows = duck_rows(tables, f"""WITH {VALID_POINTS_SQL}, {LAST},
        members AS (SELECT DISTINCT fit, unnest(images) AS file_name FROM last)
        SELECT fit, vector FROM pts JOIN members USING (file_name) WHERE file_name IN (SELECT path FROM image_files)""")
    want = {}
    for fit in {w[0] for w in words}:
        points = np.array([r[1] for r in rows if r[0] == fit])
        ids = [w[1] for w in words if w[0] == fit]
        if len(points):
            centroids, sizes = refit(points, np.array([w[2] for w in words if w[0] == fit]))
            want |= {(fit, i): (n, c) for i, n, c in zip(ids, sizes, centroids) if n}
    got = {(r["fit"], r["cluster_id"]): (r["cluster_size"], r["centroid"]) for r in forget_deleted_images(spark, tables, out_dir).collect()}
    assert got.keys() == want.keys() and want
    for key, (n, centroid) in want.items():
        assert got[key][0] == n
        assert np.allclose(got[key][1], centroid, rtol=1e-9)

    _, present = duck_rows(tables, "SELECT DISTINCT path FROM image_files")
    present = {p for p, in present}
    stored = {r[0] for r in spark.read.parquet(f"{out_dir}/descriptors").select("file_name").collect()}
    assert stored and stored <= present
    for fit in {f for f, _ in want}:
        assert {r[0] for r in S.read_members(spark, f"{out_dir}/fits/{fit}").select("file_name").collect()} <= present
