"""Repeated lines across documents, by a deletion-neighbourhood join.

Equal lines are found at any length.  Two longer lines are also alike if one
word differs between them: replaced, added or missing.  Such lines have a
variant with one word left out in common.  Every line emits all these variants
as hashed keys; lines that meet under a key are alike, so each needs to be
compared only with the earliest line there, word by word.  Of alike lines the
earliest stays, and only a line that stays can displace others.

Most lines have no like.  Since the differing word lies in one half of a line,
the other half is the same in both; only lines that share a half with another
line emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visterm.llm.frames import written

#: Shorter lines are copies only if they are equal: with a word changed they say something else.
MIN_WORDS = 8
#: A document that shares this part of its shingles with one earlier document is a copy as a whole.
COPY_PERCENT = 80
SHINGLE_WORDS = 5

_WORD = r"[^\x20\x09-\x0D]+"
_LAST = 2**63 - 1


def line_words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_WORD), 0)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document, number, word count and hashes, and the hashes of a longer line's halves."""
    lines = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    words = lines.select("id", "line_no", line_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    n = F.size("words")

    def halves(longer: Column) -> list[Column]:
        """Keys of the first and last half, next to a like so that the longer of both has ``longer`` words."""
        half = F.floor(longer / 2).cast("int")
        return [F.xxhash64(F.lit(0), F.slice("words", F.lit(1), half)), F.xxhash64(F.lit(1), F.slice("words", n - half + 1, half))]

    return words.select(
        "id", "line_no", n.alias("n"), F.xxhash64("words").alias("line"), F.xxhash64(F.lit(7), "words").alias("check"),
        F.when(n >= MIN_WORDS, F.array_distinct(F.array(*halves(n), *halves(n + 1)))).alias("halves"),
    )


def _sharing_half(lines: DataFrame) -> DataFrame:
    """The lines with a half that another line has too."""
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("half")
    return halves.join(shared, "half").select("line").distinct()


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of every line with each word left out, and of the line itself as the variant of one with a word more."""
    word = lines.select("line", F.size("words").alias("n"), F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("at", "word"))
    upto = Window.partitionBy("line").orderBy("at")
    whole = Window.partitionBy("line")
    # Words hash with their distance from the line's start, and from its end; the last row stands for the gap after all words.
    from_start = F.when(F.col("word").isNotNull(), F.xxhash64("word", "at")).otherwise(F.lit(0))
    from_end = F.when(F.col("word").isNotNull(), F.xxhash64("word", F.col("at") - F.col("n"))).otherwise(F.lit(0))
    summed = word.select(
        "line", "n", "at", from_start.alias("s"), from_end.alias("e"),
        F.bit_xor(from_start).over(upto).alias("start"),
        F.bit_xor(from_end).over(upto).bitwiseXOR(F.bit_xor(from_end).over(whole)).alias("end"),
    )
    left, right = F.col("start").bitwiseXOR(F.col("s")), F.col("end").bitwiseXOR(F.col("e"))
    without = F.when(F.col("at") < F.col("n"), F.xxhash64("n", "at", left, "end"))
    gap = F.xxhash64(F.col("n") + 1, "at", left, right)
    return summed.select("line", "at", F.explode(F.array(without, gap)).alias("key")).where("key is not null")


def _one_word_apart(a: Column, b: Column, at: Column) -> Column:
    """Whether two word lists agree before place ``at`` and, with at most one word left out of each, after it."""
    longer = F.greatest(F.size(a), F.size(b))
    tail = longer - at - 1
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (F.slice(a, F.lit(1), at) == F.slice(b, F.lit(1), at)) & (
        F.slice(a, F.size(a) - tail + 1, tail) == F.slice(b, F.size(b) - tail + 1, tail)
    )


def _near_lines(candidates: DataFrame) -> DataFrame:
    """Of lines (``line``, ``id``, ``line_no``, ``words``), those one word apart from an earlier one that stays, with that one's place.

    Lines are judged in order of their places: each stays unless one that
    stays is alike.  That takes rounds: an open line that is the first under
    all its keys stays, and the others under those keys are dropped.  Every
    round settles at least the first open line of each group of alike lines;
    rounds beyond the first few are only needed where lines form chains.
    """
    keys = _variants(candidates)
    # A line with a word twice in a row counts twice under one key; then it meets only itself.
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    met = keys.join(shared, "key").join(candidates.select("line", F.struct("id", "line_no").alias("place")), "line")
    first = F.min(F.struct("place", "line")).alias("head")
    heads = met.groupBy("key").agg(first)
    own = candidates.select("line", F.col("words").alias("own"))
    other = candidates.select(F.col("line").alias("_head"), F.col("words").alias("other"))
    open_lines = written(
        met.join(heads, "key").withColumn("_head", F.col("head.line")).join(own, "line").join(other, "_head")
        .where((F.col("line") == F.col("_head")) | _one_word_apart(F.col("own"), F.col("other"), F.col("at")))
        .select("line", "place", "key")
    )
    dropped = None
    while not open_lines.isEmpty():
        seen = open_lines.join(open_lines.groupBy("key").agg(first), "key").withColumn("_head", F.col("head.line"))
        judged = written(
            seen.groupBy("line").agg(
                F.max(F.col("_head") != F.col("line")).alias("behind"),
                F.collect_set(F.when(F.col("_head") != F.col("line"), F.col("head"))).alias("heads"),
            )
        )
        staying = judged.where("not behind").select(F.col("line").alias("kept"))
        beaten = written(
            judged.select("line", F.explode("heads").alias("head")).join(staying, F.col("head.line") == F.col("kept"))
            .groupBy("line").agg(F.min("head.place").alias("like"))
        )
        dropped = beaten if dropped is None else dropped.union(beaten)
        settled = staying.toDF("line").union(beaten.select("line"))
        open_lines = written(open_lines.join(settled, "line", "left_anti"))
    return candidates.select("line", F.struct("id", "line_no").alias("like")).limit(0) if dropped is None else dropped


def _repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines with a word, and the repeated ones with the place ``like`` of the earlier line that stays."""
    occurrences = written(_lines(docs))
    place = F.struct("id", "line_no")
    lines = occurrences.groupBy("line", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    wanted = lines.join(_sharing_half(occurrences), "line").groupBy("first.id").agg(F.collect_list(F.struct("first.line_no", "line")).alias("wanted"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.split("text", "\n").alias("lines"))
    candidates = written(
        texts.join(wanted.hint("shuffle_hash"), "id")
        .select("id", F.inline(F.transform("wanted", lambda w: F.struct(w["line_no"].alias("line_no"), w["line"].alias("line"), F.get("lines", w["line_no"]).alias("text")))))
        .select("id", "line_no", "line", line_words(F.col("text")).alias("words"))
        .where(F.xxhash64("words") == F.col("line"))
        .dropDuplicates(["line"])
    )
    judged = lines.join(_near_lines(candidates), "line", "left").where("like is not null or copies > 1")
    repeated = (
        occurrences.join(judged.select("line", "check", "first", "like"), ["line", "check"])
        .withColumn("copy", place != F.col("first"))
        .where("copy or like is not null")
        .select("id", "line_no", "line", "n", (~F.col("copy")).alias("near"), F.coalesce("like", "first").alias("like"))
    )
    return occurrences, repeated


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id``, ``line_no`` (from 0), ``line`` (hash), ``n`` (words), ``near``.

    Earlier means a smaller ``doc_id``, then a smaller line number; null ids
    come last.  ``near`` is false if an equal earlier line exists, and true if
    only one with a word replaced, added or missing does.  A line only counts
    as a repeat if an earlier line that is none itself equals or resembles it,
    so in a chain of lines that each differ by one word, every other one stays.
    White space between words does not count.  Lines under ``MIN_WORDS`` words
    are never near; lines without a word, null and empty texts are left alone.
    An empty table gives an empty result.
    """
    return _repeats(docs)[1].select(F.nullif("id", F.lit(_LAST)).alias("doc_id"), "line_no", "line", "n", "near")


def _place_key(line_no: Column, line: Column) -> Column:
    return F.shiftleft(line_no.cast("long"), 32).bitwiseOR(line.bitwiseAND(F.lit(2**32 - 1)))


def _near_copies(occurrences: DataFrame, repeated: DataFrame) -> DataFrame:
    """Ids of documents that share ``COPY_PERCENT`` of their shingles with what stays of one earlier document.

    The shared shingles are estimated from below: a shared line has one for
    each word, less those that span its edited word or a place where the
    shared lines do not follow each other in both documents.
    """
    texts = occurrences.groupBy("id").agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("lines"))
    lost = repeated.groupBy("id").agg(F.sum("n").alias("lost"))
    left = texts.join(lost, "id", "left").select(F.col("id").alias("source"), (F.col("words") - F.coalesce("lost", F.lit(0))).alias("left"))
    met = (
        repeated.where(F.col("like.id") != F.col("id")).groupBy("id", F.col("like.id").alias("source"))
        .agg(
            F.sum("n").alias("shared"), F.count(F.lit(1)).alias("shared_lines"), F.sum(F.col("near").cast("int")).alias("edits"),
            F.count_distinct(F.col("line_no") - F.col("like.line_no")).alias("runs"),
        )
        .join(texts, "id").where("2 * shared > words").join(left, "source")
    )
    span = SHINGLE_WORDS - 1
    shared = F.col("shared") - (span + 1) * F.col("edits") - span * (F.col("runs") + F.col("lines") - F.col("shared_lines"))
    return met.where(100 * shared >= COPY_PERCENT * (F.col("words") + F.col("left") - shared)).select("id")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, with their columns, without the lines that repeat an earlier one.

    A document that nearly equals an earlier one as a whole keeps its text:
    near-duplicate removal judges it.  A document of which no line with a word
    is left is dropped; null, empty and blank texts stay as they are.
    """
    occurrences, found = _repeats(docs)
    repeated = written(found)
    cut = repeated.join(_near_copies(occurrences, repeated), "id", "left_anti")
    cut = cut.groupBy("id").agg(F.collect_set(_place_key(F.col("line_no"), F.col("line"))).alias("cut"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"))
    # Number and hash of a line in one integer, so that sets of them are compared by hashing, however many lines there are.
    lines = F.split("row.text", "\n")
    own = F.transform(lines, lambda line, i: _place_key(i, F.xxhash64(line_words(line))))
    kept = F.array_join(F.transform(F.array_except(own, "cut"), lambda key: F.get(lines, F.shiftright(key, 32).cast("int"))), "\n")
    joined = rows.join(cut.hint("shuffle_hash"), "id", "left")
    return (
        joined.withColumn("row", F.col("row").withField("text", F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(kept)))
        .where(F.col("cut").isNull() | F.col("row.text").rlike(_WORD)).select("row.*")
    )
