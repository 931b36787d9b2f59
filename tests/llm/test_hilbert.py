"""The curve visits neighbours, and shards are equal runs that narrow every column."""

import zlib

from visterm.llm.hilbert import curve_positions, hilbert_shards


def test_consecutive_cells_are_neighbours():
    for dimensions, bits in ((2, 3), (3, 4), (4, 2)):
        side, cells = 1 << bits, [0] * (1 << dimensions * bits)
        for cell, place in enumerate(curve_positions(dimensions, bits)):
            cells[place] = cell
        levels = [[c // side**d % side for d in range(dimensions)] for c in cells]
        assert all(sum(abs(a - b) for a, b in zip(u, v)) == 1 for u, v in zip(levels, levels[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 50 == 0 else "ä" * (i * 37 % 900), ["en", "de", None][i % 3], f"s{i * i % 7}") for i in range(1003)]
    rows += [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = hilbert_shards(df, 24).collect()
    assert len(got) == len(rows)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert all(r["size"] == len(texts[r["doc_id"]]) + 8 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in got)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {1006 // 24, 1006 // 24 + 1}
    langs = {i: lang for i, _, lang, _ in rows}
    assert sum(len({langs[r["doc_id"]] for r in got if r["shard"] == s}) for s in range(24)) < 24 * 2.5


def test_empty_and_tiny_tables(spark):
    df = spark.createDataFrame([(1, "a", "en", "s")], "doc_id long, text string, lang string, source string")
    assert [tuple(r)[-2:] for r in hilbert_shards(df).collect()] == [(0, 0)]
    assert hilbert_shards(df.limit(0)).count() == 0


def test_long_names_that_begin_alike_are_told_apart(spark):
    """Made-up hosts that differ after their first nine letters."""
    rows = [(i, "x" * (i * 7919 % 1000), "en", f"https://{chr(97 + i % 16)}.example") for i in range(4800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sources = {i: source for i, _, _, source in rows}
    found = {}
    for r in hilbert_shards(df, 24).collect():
        found.setdefault(r["shard"], set()).add(sources[r["doc_id"]])
    assert sum(map(len, found.values())) / 24 < 6
