"""Quality rules whose thresholds follow each language and source.

Quantile sketches of the texts' measures are built per language and source and
merged per language, so one pass over the corpus gives every group its own
usual range.  The sketches are histograms, so that every run finds the same.  A document far above the usual range of its
group is rejected.  Because the limit is a distance from the quartiles, not a
quantile itself, a group without outliers loses nothing.  No source may exceed
the median limit of its language's sources, so one that is mostly junk does not
make junk its usual range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visterm.llm.frames import saved, with_small, written
from visterm.llm.words import mix, slices, span_hashes, split_words, windows

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Measures with an adaptive limit, and the least distance from the upper quartile that counts as unusual.
RULES = {"symbol_rate": 0.1, "capital_rate": 0.2, "repeat_rate": 0.2, "dup_line_rate": 0.4}
#: Limits lie this many interquartile ranges above the upper quartile.
FENCE = 4.0
#: A group of this many documents weighs as much as its whole language in its limits.
PRIOR_DOCUMENTS = 200
#: Sketches count rates in steps of one part in this many.
BINS = 1000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CAPITAL = np.isin(np.arange(256), list(range(65, 91)))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _later_equals(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier."""
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    """Counts over whole texts; all are 0 for a null text.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line of the text, ``n_repeat_words`` the words in
    three-word windows that occur twice or more, the first included, and
    ``n_lines`` all lines with a word.
    """
    parts = []
    for texts in slices(text):
        data, offsets = texts.data, texts.offsets
        words = split_words(texts)
        in_words = np.zeros(len(data) + 1, dtype=np.int8)
        in_words[words.begin] += 1
        in_words[words.end] -= 1
        starts_char = (np.cumsum(in_words[:-1]) > 0) & ((data & 0xC0) != 0x80)

        begin, end, first = texts.spans(data != 10)
        sums = np.searchsorted(words.begin, begin), np.searchsorted(words.begin, end)
        worded = sums[1] > sums[0]
        line_text = np.repeat(np.arange(len(texts)), np.diff(first)).astype(np.uint64)
        lines = span_hashes(texts.running_hash(fold_case=False), begin, end) ^ mix(line_text + np.uint64(1))
        repeated = np.zeros(len(begin), dtype=bool)
        repeated[worded] = _later_equals(lines[worded])

        hashes, at = windows(words, 3)
        word_text = np.repeat(np.arange(len(texts)), np.diff(words.first)).astype(np.uint64)
        _, group, seen = np.unique(hashes ^ mix(word_text[at] + np.uint64(1)), return_inverse=True, return_counts=True)
        again = at[seen[group] > 1] if len(at) else at
        covered = np.zeros(len(words.hashes), dtype=bool)
        for step in range(3):
            covered[again + step] = True

        parts.append([
            np.diff(words.first), _per_text(starts_char, offsets), _per_text(_SYMBOL[data], offsets),
            _per_text(repeated, first), _per_text(covered, words.first), _per_text(_CAPITAL[data], offsets), _per_text(worded, first),
        ])
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=list(COUNTS))


# Spark evaluates a deterministic function again in every filter on its result, in a second Python worker for each task.
text_counts = text_counts.asNondeterministic()


def _rates(counts: str) -> dict[str, Column]:
    def per(part: str, whole: str) -> Column:
        return F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))

    return {
        "symbol_rate": per("n_symbols", "n_words"),
        "capital_rate": per("n_capitals", "word_chars"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "dup_line_rate": per("n_dup_lines", "n_lines"),
    }


def _sketches(measured: DataFrame) -> DataFrame:
    """Histograms of all rates per ``lang`` and ``source``: ``rule``, ``bin``, ``n``.  Adding up the rows of groups merges them."""
    bins = [F.struct(F.lit(name).alias("rule"), F.round(rate * BINS).cast("long").alias("bin")) for name, rate in _rates("counts").items()]
    return measured.select("lang", "source", F.inline(F.array(*bins))).groupBy("lang", "source", "rule", "bin").agg(F.count(F.lit(1)).alias("n"))


def _limits(sketches: DataFrame, *group: str) -> DataFrame:
    """The limit of every rate for each ``group``, as a struct ``limits``, and its documents ``n``."""
    whole = Window.partitionBy(*group, "rule")
    upto, total = F.sum("n").over(whole.orderBy("bin")), F.sum("n").over(whole)
    placed = sketches.select(*group, "rule", (F.col("bin") / BINS).alias("rate"), (upto / total).alias("upto"), total.alias("total"))
    low, high = (F.min(F.when(F.col("upto") >= q, F.col("rate"))) for q in (0.25, 0.75))
    rules = placed.groupBy(*group, "rule").agg(F.max("total").alias("n"), low.alias("low"), high.alias("high"))
    least = F.element_at(F.create_map(*[F.lit(x) for item in RULES.items() for x in item]), F.col("rule"))
    limit = F.col("high") + F.greatest(FENCE * (F.col("high") - F.col("low")), least)
    return rules.groupBy(*group).agg(
        F.max("n").alias("n"), F.struct(*[F.max(F.when(F.col("rule") == name, limit)).alias(name) for name in RULES]).alias("limits")
    )


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Limits of every rate per ``lang`` and ``source``, from ``measured`` with a struct column ``counts``.

    A group's own limits and those of its language are averaged, the group's
    weighing more the more documents it has.  The median of the own limits of
    the language's sources caps the result; of two middle ones, the lower counts.
    """
    groups = saved(_sketches(measured))
    own = _limits(groups, "lang", "source").withColumnRenamed("limits", "own")
    merged = groups.groupBy("lang", "rule", "bin").agg(F.sum("n").alias("n"))
    language = _limits(merged, "lang").select(F.col("lang").alias("_lang"), F.col("limits").alias("all"))
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    mixed = own.join(language, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source", *[(weight * F.col(f"own.{n}") + (1 - weight) * F.col(f"all.{n}")).alias(n) for n in RULES]
    )
    caps = own.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY own.{n})").alias(f"_{n}") for n in RULES]
    )
    return mixed.join(caps, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source", F.struct(*[F.least(n, f"_{n}").alias(n) for n in RULES]).alias("limits")
    )


def _judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Each ``row`` with its verdict ``quality``, from ``rows`` of ``row`` (with ``lang`` and ``source``) and ``counts``."""
    rated = with_small(rows, limits, F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source")))
    n_words, repeats = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    usual = F.lit(True)
    for name, rate in _rates("counts").items():
        usual = usual & (rate <= F.col(f"limits.{name}"))
    return rated.select("row", F.struct(*[F.col(f"counts.{c}").alias(c) for c in COUNTS], failed.alias("base_failed"), (~failed & usual).alias("kept")).alias("quality"))


def rate_quality(docs: DataFrame, column: str = "quality") -> DataFrame:
    """All rows and columns of ``docs`` but ``text``, with a struct ``column`` added; needs ``text``, ``lang`` and ``source``.

    The struct holds the counts of ``text_counts``, ``base_failed`` (under 50
    words, or more than half of the words in repeated three-word windows) and
    ``kept``.  Null languages and sources form groups of their own; a null or
    empty text fails.  Repeated rows are rated alike, and an empty table stays
    empty.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = written(docs.select(F.struct(*others).alias("row"), text_counts("text").alias("counts")))
    return _judged(rows, adaptive_limits(rows.select("row.lang", "row.source", "counts"))).select("row.*", F.col("quality").alias(column))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, with their columns."""
    limits = adaptive_limits(docs.select("lang", "source", text_counts("text").alias("counts")))
    rows = docs.select(F.struct("*").alias("row"), text_counts("text").alias("counts"))
    return _judged(rows, limits).where("quality.kept").select("row.*")
