import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from visterm.plans import images


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def make_png(pixels: np.ndarray, colour: int, filters=(0, 1, 2, 3, 4)) -> bytes:
    """A PNG encoder for tests: each scanline uses the next filter type in turn."""
    h = pixels.shape[0]
    rows = pixels.reshape(h, -1).astype(np.int64)
    bpp = {0: 1, 2: 3, 6: 4}[colour]
    raw = b""
    prior = np.zeros(rows.shape[1], np.int64)
    for y in range(h):
        kind = filters[y % len(filters)]
        line = rows[y]
        out = []
        for i, x in enumerate(line):
            left = line[i - bpp] if i >= bpp else 0
            up = prior[i]
            ul = prior[i - bpp] if i >= bpp else 0
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, ul)][kind]
            out.append((x - pred) % 256)
        raw += bytes([kind]) + bytes(out)
        prior = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    w = pixels.shape[1]
    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _blobs(seed=0, size=64):
    rng = np.random.default_rng(seed)
    yy, xx = np.mgrid[0:size, 0:size]
    img = np.zeros((size, size))
    for _ in range(6):
        cy, cx, s = rng.uniform(16, 48), rng.uniform(16, 48), rng.uniform(2, 5)
        img += np.exp(-((yy - cy) ** 2 + (xx - cx) ** 2) / (2 * s * s)) * rng.uniform(0.5, 1)
    return (img / img.max() * 255).astype(np.uint8)


def test_extract_and_search_query_image(spark, tables_dir, out_dir):
    sets = images.extract_image_descriptors(spark, tables_dir, out_dir=out_dir)
    rows = sets.select("file_name", F.size("features").alias("n")).collect()
    assert rows and all(r["n"] > 0 for r in rows)
    width = sets.select(F.explode("features").alias("f")).select(F.size("f")).distinct().collect()
    assert [r[0] for r in width] == [128]
    ranked = images.search_query_image(spark, tables_dir).collect()
    assert [r["rank"] for r in sorted(ranked, key=lambda r: r["rank"])] == list(range(1, len(ranked) + 1))
