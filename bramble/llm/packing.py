"""Pack tokenized documents into as few sequences of a fixed length as possible.

Best fit, longest documents first: every document goes to the sequence with the smallest gap that
holds it. All documents of one length, and all sequences with one gap, are handled together as a
run. A sweep matches the longest documents with the gaps that follow their length; where more
documents than gaps meet, their rank decides; the gaps are updated and the sweep goes on. There is
at most one run per length, so the sweeps need only the number of documents of each length. Spark
counts and ranks the documents and looks up the place of each.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored

#: What byte-level tokenizers split a text into before they merge bytes.
TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: White space with the word after it. A word's tokens do not depend on what stands around it.
WORD = re.compile(r"\s*\S+|\s+")
#: Control characters that are white space here, but not for tokenizers.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: White space before a space. Without it, every space starts a word.
WIDE_SPACES = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
#: Marks that are tokens of their own after a letter or digit.
MARKS = ".,;:!?"
#: Words whose tokens a worker keeps, and their greatest length.
KEPT_WORDS, KEPT_CHARS = 1 << 19, 40
#: More than the pieces of one length; a length and a rank make one number.
RANKS = 1 << 40
PIECES = "piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """The ids, four bytes each, that a byte-level tokenizer gives to words; frequent ones stay."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("words", pat_str=TOKENS, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if word[-1] in MARKS and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.tokenizer.encode(word, allowed_special="all")).tobytes()
        if len(word) <= KEPT_CHARS:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
            self[""] = b""
        if SEPARATORS.search(text):
            words = [text]
        elif "\0" in text or any(pair in text for pair in WIDE_SPACES):
            words = WORD.findall(text)
        else:
            words = text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def worker_ids(path: str) -> WordIds:
    """The word ids of this Python worker, kept from task to task."""
    return WordIds(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids_crc32.

    A document is its ids and ``end_id``. Those above ``capacity`` are cut so that only the first
    piece is shorter. ``tokenizer`` is the path, on every executor, of a file with a byte-level vocabulary in the
    order of its merges: lines of a token in base 64 and its id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = worker_ids(tokenizer)
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids.of_text(value.as_py() or "") + np.array([end_id], "<u4").tobytes()
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                rows += [(key, i, a, b - a, crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"piece": "int32"}), preserve_index=False, schema=schema)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(cut, f"doc_id long, {PIECES}")


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the documents of each length go, for ``counts`` documents per length.

    One row per match of two runs: the documents of ``length`` from rank ``first`` on fill the
    sequences from ``sequence`` on, ``each`` of them in a sequence, from ``offset`` on.
    """
    gaps: list[int] = []  # in order, so the smallest gap that holds a document follows its length
    runs: dict[int, list[tuple[int, int]]] = {}  # sequences (first, number) with each gap
    opened, places = 0, []

    def put_back(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = min(gap // length, left)
            used = min(n, left // each)
            places.append((length, rank, first, each, capacity - gap))
            put_back(gap - each * length, first, used)
            put_back(gap, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return pd.DataFrame(places, columns=["length", "first", "sequence", "each", "offset"])


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose lengths run from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Repeated and equal pieces each get a place of
    their own. Existing columns of these two names are replaced. An empty table stays empty.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # the rank of a piece among those of its length: by partition, then inside the partition
    placed = stored(pieces.select(F.struct(*columns).alias("row"), F.col(length).alias("length"),
                                  F.spark_partition_id().alias("part")), "pieces")
    parts = placed.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")
                             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    ranked = placed.withColumn("inside", inside).join(offsets, ["length", "part"]).select(
        "row", "length", (F.col("before") + F.col("inside") - 1).alias("rank"))
    counts = {r["length"]: r["n"] for r in
              parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = best_fit(counts, capacity).sort_values(["length", "first"])
    starts = places["length"].to_numpy() * RANKS + places["first"].to_numpy()
    sequences, each, offsets_there = places[["sequence", "each", "offset"]].to_numpy().T

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, lengths * RANKS + ranks, side="right") - 1
        nth = lengths * RANKS + ranks - starts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + nth // each[at],
                             "offset": offsets_there[at] + nth % each[at] * lengths})

    return ranked.withColumn("place", place("length", "rank")).select("row.*", "place.*")
