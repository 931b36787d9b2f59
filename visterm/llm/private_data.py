"""Personal data: exact formats, and further candidates chosen by boosted trees.

Four formats are always reported: e-mail addresses, IP addresses, payment card
numbers and international phone numbers.  Broad generators then propose every
longer number and everything around an at sign.  What the exact formats miss
lacks their telling mark, so boosted trees learn from confirmed phone numbers and
addresses rewritten without it, against numbers that are plainly something else.
They score each proposal by its format and surroundings, and a threshold set on
held-out examples decides.  Trees and threshold become plain SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visterm.llm import spans
from visterm.llm.frames import saved

KINDS = ("email", "ip", "card", "phone", "number", "address")
_LOCAL = "A-Za-z0-9._%+-"
#: A run is tried only at its first character or right after the match before it: within a run, no later start could
#: succeed where the first one fails, and long runs stay linear.
PATTERNS = (
    rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"(?<![0-9A-Za-z])[+(]?[0-9][0-9 ()./-]{6,40}(?<=[0-9])(?![0-9A-Za-z])",
    r"(?<![^\s])(?:(?!(?i:[(\[]at[)\]]))[^\s@]){1,64}+ ?(?:@|(?i:[(\[]at[)\]])) ?[^\s@]{3,255}+(?: ?(?i:[(\[]dot[)\]]) ?[^\s@]{2,255}+)*+",
)
#: A text without this has no match.
_NEEDS = ("@", ".", "", "+", "", "")
_SPAN = ("kind", "start", "end", "word")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Dates, ranges of years, grouped thousands, and four dotted numbers.
_NOT_PHONE = (
    r"^(?:(?:1[5-9]|20)[0-9]{2}[-./ ]+[01]?[0-9][-./ ]+[0-3]?[0-9]\b.*|[0-3]?[0-9][-./ ]+[0-3]?[0-9][-./ ]+(?:1[5-9]|20)[0-9]{2}\b.*"
    r"|(?:1[5-9]|20)[0-9]{2}[-/ ]+(?:1[5-9]|20)[0-9]{2}|[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+(?:\.[0-9]+){3})$"
)
#: What stands before prices and the numbers of things.
_THING = r"(?:[$€£¥]|\b(?:isbn|issn|doi|pages?|pp|vol|volume|version|id|order|invoice|serial|item|part|total|sku)\b[^a-z0-9]*)\s*$"
_HOST = r"(?:@|(?i:[(\[]at[)\]])) ?[^\s@]*[^\s@.](?:\.| ?(?i:[(\[]dot[)\]]) ?)[A-Za-z]{2,}"
#: Longer numbers are no phone numbers.
_PHONE_DIGITS = 15

#: The precision that the threshold must reach on the quarter of the examples that is held out.
PRECISION = 0.98


def _valid(kind: int, span: Column) -> Column:
    word = span["word"]
    if kind == 1:
        return word.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == 2:
        return F.call_function("luhn_check", F.regexp_replace(word, "[^0-9]", ""))
    if kind == 3:
        return F.length(F.regexp_replace(word, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _count(word: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(word, f"[^{kept}]", "")).cast("double")


def _before(text: Column, span: Column) -> Column:
    return F.substring(F.lower(F.substring(text, F.greatest(span["start"] - 15, F.lit(1)), F.least(span["start"], F.lit(16)))), 1, 16)


def _impersonal(span: Column) -> Column:
    """Whether a proposal is plainly no phone number or address."""
    word, digits = span["word"], _count(span["word"], "0-9")
    number = (digits < 7) | (digits > _PHONE_DIGITS) | word.rlike(_NOT_PHONE) | span["before"].rlike(_THING)
    return F.when(span["kind"] == 4, number).otherwise(~word.rlike(_HOST))


def _unmarked(span: Column) -> Column:
    """An e-mail address without its at sign, or a phone number as written within its country, in all usual ways."""
    word = span["word"]
    national = F.regexp_replace(word, r"^\+(?:[0-9]{1,3}[ .-]+|[0-9]{1,3}(?=\()|[0-9]{2})", "")
    digits = F.regexp_replace(national, "[^0-9]", "")
    phones = F.array(
        F.substring(word, 2, 100), national, F.concat(F.lit("0"), digits), F.regexp_replace(digits, "^(...)", "0$1 "),
        F.regexp_replace(F.regexp_replace(national, "^[^0-9]+", ""), "[^0-9]+", "-"),
    )
    return F.when(span["kind"] == 3, phones).otherwise(
        F.array(*[F.regexp_replace(word, "@", at) for at in (" (at) ", "(at)", " [at] ", "[at]", " @ ")])
    )


def _shortened(span: Column) -> Column:
    """A plainly impersonal proposal, and a long number also cut to the length of a phone number, as record numbers have any length."""
    word = span["word"]
    cut = F.substring(word, F.lit(1), (F.pmod(F.xxhash64(word), F.lit(8)) + 7).cast("int"))
    return F.when(word.rlike(f"^[0-9]{{{_PHONE_DIGITS + 1},}}$"), F.array(word, cut)).otherwise(F.array(word))


def _examples(found: Column, words: Callable[[Column], Column], label: int) -> Column:
    """The forms ``words`` of all spans, with their label and features."""
    forms = F.flatten(F.transform(found, lambda s: F.transform(words(s), lambda w: F.struct(s["start"].alias("start"), w.alias("word"), s["before"].alias("before")))))
    return F.transform(forms, lambda s: F.struct(s["start"].alias("start"), F.lit(label).alias("label"), *[c.alias(n) for n, c in _features(s).items()]))


def _features(span: Column) -> dict[str, Column]:
    word = span["word"]
    runs = F.transform(F.regexp_extract_all(word, F.lit("[0-9]+"), F.lit(0)), F.length)
    return {
        "length": F.length(word).cast("double"),
        "digits": _count(word, "0-9"),
        "letters": _count(word, "A-Za-z"),
        "dots": _count(word, "."),
        "breaks": _count(word, r" ()/\-"),
        "run": F.coalesce(F.array_max(runs), F.lit(0)).cast("double"),
        "trunk": word.rlike("^[(]?0").cast("double"),
        "named": span["before"].rlike("tel|phone|fax|call|mail|card|contact").cast("double"),
    }


FEATURES = ("length", "digits", "letters", "dots", "breaks", "run", "trunk", "named")


def _tree(node, row: Column) -> Column:
    """A fitted tree as nested conditions on the fields of ``row``."""
    if node.numDescendants() == 0:
        return F.lit(node.prediction())
    split = node.split()
    below = row[FEATURES[split.featureIndex()]] <= split.threshold()
    return F.when(below, _tree(node.leftChild(), row)).otherwise(_tree(node.rightChild(), row))


def fit_choice(examples: DataFrame):
    """Learn from all examples (``label`` and the features) what to report; returns a condition on a struct of features, or None.

    Without both personal and impersonal examples, or if no threshold is
    precise enough, nothing is added to the exact formats.
    """
    # Examples with equal features count as one row with their number as its weight, so all of them make a small table.
    held_out = F.pmod(F.xxhash64("start", "doc_id", F.lit(1)), F.lit(4)) == 0
    counted = saved(examples.groupBy(held_out.alias("held_out"), "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")))
    known = counted.where(~F.col("held_out"))
    if known.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=32, seed=11, weightCol="n").fit(vectors)
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

    def score(row: Column) -> Column:
        return reduce(add, (w * _tree(root, row) for w, root in trees))

    # The lowest score from which on the held-out examples are personal often enough; below 0 the trees themselves say no.
    by_score = (
        counted.where("held_out")
        .withColumn("score", F.round(score(F.struct(*FEATURES)), 3))
        .groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n"))
        .orderBy(F.desc("score")).collect()
    )
    hits = n = 0
    threshold = None
    for row in by_score:
        hits, n = hits + row["hits"], n + row["n"]
        if row["score"] > 0 and hits >= PRECISION * n:
            threshold = row["score"]
    if threshold is None:
        return None
    return lambda row: F.round(score(row), 3) >= threshold


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: ``doc_id``, ``base`` (spans of the exact formats) and ``added`` (further chosen spans).

    A span has ``kind`` (a place in ``KINDS``), ``start``, ``end`` in code
    points, end exclusive, and ``word``.  Matches of one format do not
    overlap; a match with an impossible value (an IP part above 255, a failed
    card checksum, a phone number of other than 9 to 15 digits) is dropped.
    Null and empty texts have no spans; repeated rows and null ids are
    returned as they come, and an empty table stays empty.
    """
    words = [
        F.when(F.contains("text", F.lit(need)), F.regexp_extract_all("text", F.lit(pattern), 0)).otherwise(F.array().cast("array<string>"))
        for need, pattern in zip(_NEEDS, PATTERNS)
    ]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select("*", *[w.alias(f"_{i}") for i, w in enumerate(words)])
    text = F.col("text")
    places = [spans.found(text, F.col(f"_{i}"), pattern, i) for i, pattern in enumerate(PATTERNS)]
    base = F.concat(*[F.filter(p, partial(_valid, i)) for i, p in enumerate(places[:4])])
    placed = matched.select("doc_id", "text", base.alias("base"), F.concat(*places[4:]).alias("proposed"))

    def situated(span: Column) -> Column:
        meets = F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
        return F.struct(*[span[n].alias(n) for n in _SPAN], _before(text, span).alias("before"), meets.alias("meets"))

    def described(span: Column) -> Column:
        return F.struct(*[span[n].alias(n) for n in _SPAN], *[c.alias(n) for n, c in _features(span).items()])

    marked = F.filter("base", lambda b: b["kind"].isin(0, 3))
    new = placed.select(
        "doc_id", "base", F.filter(F.transform("proposed", situated), lambda s: ~s["meets"]).alias("proposed"),
        F.transform(marked, lambda s: F.struct(*[s[n].alias(n) for n in _SPAN], _before(text, s).alias("before"))).alias("marked"),
    )
    narrow = saved(
        new.select(
            "doc_id", "base", F.transform(F.filter("proposed", lambda s: ~_impersonal(s)), described).alias("proposed"),
            F.concat(_examples(F.col("marked"), _unmarked, 1), _examples(F.filter("proposed", _impersonal), _shortened, 0)).alias("examples"),
        )
    )
    chosen = fit_choice(narrow.select("doc_id", F.inline("examples")))
    own = F.transform("proposed", lambda s: F.struct(*[s[n].alias(n) for n in _SPAN]))
    if chosen is None:
        return narrow.select("doc_id", "base", F.slice(own, 1, 0).alias("added"))
    return narrow.withColumn("proposed", F.filter("proposed", chosen)).select("doc_id", "base", own.alias("added"))
