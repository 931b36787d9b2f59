"""Byte-level BPE encoding and decoding for a public vocabulary of ranks.

A text is split into words by a pattern, and each distinct word is encoded
once: its bytes are merged, always the neighbours whose union has the lowest
rank and the leftmost of equals, until no union has a rank.  Decoding joins the
byte pieces of the ids.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words whose ids a Python worker remembers, from the first it meets; it merges others each time.
REMEMBERED_WORDS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file that has a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def merge_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The ids of one word.  Candidate merges wait in a heap, so long words take little more than linear time."""
    whole = ranks.get(word)
    if whole is not None:
        return (whole,)
    n = len(word)
    end = list(range(1, n + 1))  # where the piece that starts here ends; 0 inside a piece
    before = list(range(-1, n - 1))  # where the piece before the one that starts here starts
    waiting = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        if not 0 < middle < n or end[middle] != stop:
            continue  # one of the two pieces has been merged since
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (r := ranks.get(word[start : end[stop]])) is not None:
                heapq.heappush(waiting, (r, start, end[stop]))
        if start and (r := ranks.get(word[before[start] : stop])) is not None:
            heapq.heappush(waiting, (r, before[start], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return tuple(ids)


class _Words(dict):
    """Ids of words as bytes of 32-bit numbers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_word(word.encode(), self.ranks), dtype=np.int32).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


class Vocabulary:
    """Ranks of byte pieces, and the words encoded so far.  A Python worker keeps its copy from task to task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = np.full(max(ranks.values()) + 1, b"", dtype=object)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.words = _Words(ranks)

    def __reduce__(self):
        return Vocabulary, (self.ranks,)


class ByteBPE:
    """Encodes and decodes columns with one vocabulary, which is read once and sent to every worker."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(read_ranks(path or default_vocabulary())))

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text without special tokens; none for a null or empty text."""
        vocabulary = self._vocabulary

        @F.arrow_udf(ArrayType(IntegerType(), containsNull=False))
        def ids(texts: pa.Array) -> pa.Array:
            encode_word, split = vocabulary.value.words.__getitem__, regex.compile(SPLIT).findall
            rows = [b"".join(map(encode_word, split(text.as_py() or ""))) for text in texts]
            ends = np.cumsum([0, *[len(row) // 4 for row in rows]], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))

        return ids(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that an array of token ids stands for; empty for null."""
        vocabulary = self._vocabulary

        @F.arrow_udf(BinaryType())
        def joined(rows: pa.Array) -> pa.Array:
            pieces, ids, ends = vocabulary.value.pieces, rows.values.to_numpy(), rows.offsets.to_numpy()
            return pa.array([b"".join(pieces[ids[a:b]].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

        return joined(ids)
