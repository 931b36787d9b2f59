"""The text operators applied, with production settings, to the whole ``documents`` table of a folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visterm.llm import (
    fingerprint, hilbert, licenses, line_dedup, mixing, near_dedup, prefix_trie, private_data, quality, ranked_search, rule_ensemble, secrets,
    spans,
)
from visterm.llm.byte_bpe import ByteBPE
from visterm.sources.tables import read_table


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of a copy with its last third replaced, with likeness scores."""
    return fingerprint.edited_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the byte-level BPE ids of every text, and of what they decode to."""
    bpe = ByteBPE(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of equal row counts along a Hilbert curve through language, source and size."""
    placed = hilbert.hilbert_shards(read_table(spark, tables_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier line of any document, exactly or up to one word."""
    return line_dedup.repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("line")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), percent=85)


def _same(kind: int, found: Column) -> Column:
    return F.when(found == kind, found)


def _kind_counts(found: str, names: tuple[str, ...]) -> list[Column]:
    kinds = F.transform(found, lambda span: span["kind"])
    return [F.size(F.array_compact(F.transform(kinds, partial(_same, k)))).cast("long").alias(f"n_{name}") for k, name in enumerate(names)]


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *_kind_counts("base", private_data.KINDS[:4]),
        F.sha2(spans.listed(F.col("base"), private_data.KINDS), 256).alias("base_sha256"),
        spans.listed(F.concat("base", "added"), private_data.KINDS).alias("spans"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.copies_to_take(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions and notices in every text."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every text, encoded ones included."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *_kind_counts("base", secrets.KINDS[:3]),
        F.sha2(spans.listed(F.col("base"), secrets.KINDS), 256).alias("base_sha256"),
        spans.listed(F.concat("base", "added"), secrets.KINDS).alias("spans"),
    )


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every text, and whether it passes the quality rules of its language and source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    rated = quality.rate_quality(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return rated.select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every text, by rules learned from four fifths of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    learned = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = rule_ensemble.score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), learned)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def search_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item."""
    documents, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return ranked_search.search(documents.select("doc_id", "text"), items.select("item_id", "text"), best=20)


def share_conversation_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, branched from every twentieth one."""
    return prefix_trie.prefix_trie(prefix_trie.branched(read_table(spark, tables_dir, "conversations")))
