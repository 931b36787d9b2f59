"""Ids against the public library, and the way back to the text."""

import random

import tiktoken
from pyspark.sql import functions as F

from visterm.llm.byte_bpe import SPLIT, ByteBPE, default_vocabulary, read_ranks


def test_ids_equal_the_public_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(default_vocabulary()), special_tokens={})
    rng = random.Random(6)
    pieces = ["Hello", " world's", "  ", "\n\n", "é", "日本", "😀", " 12345", "<|endoftext|>", "I'll", "\x00", "\x85", "　", "thtionthat", "a", "=", "###"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 60)))) for i in range(500)]
    rows += [(1000, None), (1001, ""), (1002, "xy" * 20_000), (1003, " " * 5000 + "a"), (1004, "=" * 30_000), (None, "a b")]
    bpe = ByteBPE(spark)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", bpe.encode("text")).withColumn("back", bpe.decode("ids"))
    got = df.withColumn("n", F.size("ids")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["ids"] == library.encode_ordinary(r["text"] or ""), r["doc_id"]
        assert bytes(r["back"]) == (r["text"] or "").encode()
    assert df.limit(0).count() == 0
