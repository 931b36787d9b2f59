"""Places of pattern matches in texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind: int, start: int, end: int, word: string>>"


def none() -> Column:
    return F.array().cast(SPAN)


def found(text: Column, words: Column, pattern: str, kind: int) -> Column:
    """The matches ``words`` of ``pattern`` in ``text`` with their places in code points, end exclusive.

    The pieces between the matches, from splitting at the pattern, give the
    distance from each match to the next.
    """
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(words)), F.length)

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["word"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["word"].alias("word"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    steps = F.zip_with(gaps, words, lambda gap, word: F.struct(gap.alias("gap"), word.alias("word")))
    start = F.struct(F.lit(0).alias("at"), none().alias("spans"))
    return F.when(F.size(words) > 0, F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(none())


def listed(spans: Column, names: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    name = F.array(*[F.lit(n) for n in names])
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ","
    )
