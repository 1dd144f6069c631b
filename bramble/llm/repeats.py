"""Find and remove long passages that occur more than once in a corpus.

A sparse suffix array is built over anchors. The anchors of a text are the places whose next bytes
(a gram) have the smallest hash within reach, so that equal passages have equal anchors. Grouping
the anchors by gram gives the intervals of the suffix array that can hold repeats; inside a group
the texts around the anchors are sorted, the tree of common-prefix intervals is scanned with a
stack, and the diversity of the bytes to the left splits each interval into its maximal repeats.
Only anchors whose gram occurs elsewhere ever move their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from bramble.llm.tables import stored

#: Bytes of a gram.
GRAM = 128
#: Different surroundings of one gram (under 50 MB) that are sorted together. More of them are compared by
#: counting the hashes of their passages, which splits any group over all tasks.
GROUP = 2 ** 16
#: Bytes of a text that are looked at together.
PIECE = 2 ** 17
REPORT = (StructType().add("n_bytes", LongType()).add("n_removed", LongType())
          .add("n_spans", LongType()).add("kept_sha256", StringType()))
_TEXT_KEY = ["doc_id", "text_hash"]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on, built by doubling."""
    n, base = len(data) - size + 1, 0x9E3779B97F4A7C15
    power, length, whole, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & length:
            part = power[done:done + n]
            whole = part if whole is None else whole * np.uint64(base) + part
            done += length
        if done == size:
            break
        power = power[:-length] * np.uint64(base) + power[length:]
        base, length = base * base % 2 ** 64, length * 2
    whole = whole ^ (whole >> np.uint64(32))
    whole = whole * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ (whole >> np.uint64(32))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    length = 1
    while length * 2 <= width:
        values, length = pick(values[:-length], values[length:]), length * 2
    return pick(values[:len(values) - (width - length)], values[width - length:])


def anchors(piece: bytes, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, its gram's hash, and start and end of the passages of ``least`` bytes around it.

    Every passage of ``least`` bytes belongs to each gram in it that has the smallest hash.
    """
    width = least - GRAM + 1
    hashes = gram_hashes(np.frombuffer(piece, np.uint8), GRAM)
    smallest = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    padded = np.concatenate([edge, smallest, edge])
    at = np.flatnonzero(sliding(padded, width, np.maximum) == hashes)
    own = np.lib.stride_tricks.sliding_window_view(padded, width)[at] == hashes[at, None]
    first = at + own.argmax(1) - (width - 1)
    last = at - own[:, ::-1].argmax(1)
    return zip(at.tolist(), hashes[at].view(np.int64).tolist(), first.tolist(),
               (last + least).tolist())


def text_anchors(raw: bytes, least: int) -> tuple[dict, list[tuple[int, int]]]:
    """Anchors of a whole text by (gram, hash of the passages around it): start, end, anchor and
    how often they occur; and the spans that repeat within the text in this way."""
    seen: dict[tuple[int, int], list[int]] = {}
    spans: list[tuple[int, int]] = []
    for start in range(0, len(raw) - least + 1, PIECE):
        piece = raw[start:start + PIECE + least - 1]
        for at, gram, first, end in anchors(piece, least):
            around = xxhash.xxh3_64_intdigest(piece[first:end], at - first) - 2 ** 63
            known = seen.setdefault((gram, around), [start + first, start + end, start + at, 0])
            known[3] += 1
            if known[3] > 1:
                spans.append((start + first, start + end))
                if known[3] == 2:
                    spans.append((known[0], known[1]))
    return seen, merged(spans)


def merged(spans) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def maximal_repeats(around: list[bytes], at: list[int], least: int
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Repeats of at least ``least`` bytes over the anchors of one gram.

    Yields the bytes that the repeat has from the anchor on, all members of its group, and the
    bytes that each of them shares to the left with another member.
    """
    right = [t[a:] for t, a in zip(around, at)]
    left = [t[:a][::-1] for t, a in zip(around, at)]
    order = sorted(range(len(right)), key=right.__getitem__)
    by_left = sorted(range(len(left)), key=left.__getitem__)
    rank = np.empty(len(left), int)
    rank[by_left] = np.arange(len(left))
    shared_left = np.array([0, *(common_prefix(left[a], left[b])
                                 for a, b in zip(by_left, by_left[1:]))])
    shared = [*(common_prefix(right[a], right[b]) for a, b in zip(order, order[1:])), -1]
    stack: list[tuple[int, int]] = []
    for i, length in enumerate(shared):
        start = i
        while stack and stack[-1][0] > length:
            deep, start = stack.pop()  # order[start..i] share ``deep`` bytes and no more
            places = np.sort(rank[order[start:i + 1]])
            same = np.minimum.reduceat(shared_left[:places[-1] + 1], places[:-1] + 1)
            longest = np.maximum(np.append(0, same), np.append(same, 0))
            held = longest + deep >= least
            if held.any():
                yield deep, np.array(by_left)[places[held]], longest[held]
        if not stack or stack[-1][0] < length:
            stack.append((length, start))


def spans_of_groups(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Repeated spans among the anchors of each gram; the rows are sorted by gram."""
    grams = rows["gram"].to_numpy()
    borders = np.append(np.flatnonzero(np.append(True, grams[1:] != grams[:-1])), len(grams))
    texts, at = rows["text"].tolist(), (rows["anchor"] - rows["start"]).tolist()
    before, after = np.full(len(rows), -1), np.zeros(len(rows), int)
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        for deep, members, longest in maximal_repeats(texts[a:b], at[a:b], least):
            before[a + members] = np.maximum(before[a + members], longest)
            after[a + members] = np.maximum(after[a + members], deep)
    held = before >= 0
    found = rows.loc[held, [*_TEXT_KEY, "anchor"]]
    return found.assign(start=found["anchor"] - before[held], end=found["anchor"] + after[held],
                        passage=None)


def passages(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Every passage of ``least`` bytes of the rows with a hash of its gram, its bytes and its
    place beside the anchor."""
    parts = []
    for doc_id, text_hash, gram, anchor, start, text in rows[
            [*_TEXT_KEY, "gram", "anchor", "start", "text"]].itertuples(index=False):
        hashes = gram_hashes(np.frombuffer(text, np.uint8), least)
        at = start + np.arange(len(hashes))
        mixed = (hashes ^ np.uint64(gram % 2 ** 64)) + (at - anchor + 2 ** 20).astype(np.uint64) \
            * np.uint64(0x9E3779B97F4A7C15)
        parts.append(pd.DataFrame({"doc_id": doc_id, "text_hash": text_hash, "anchor": anchor,
                                   "start": at, "end": at + least, "passage": mixed.view(np.int64)}))
    return pd.concat(parts)


def compare_groups(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Repeated spans (without passage) of the groups that one task can sort, and the passages of
    all larger ones. A group that goes on in the next batch is held back until it is complete."""
    held = None
    for rows in batches:
        large = rows["contexts"] > GROUP
        for at in range(0, int(large.sum()), 256):
            yield passages(rows[large].iloc[at:at + 256], least)
        rows = rows[~large]
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if len(rows):
            start = int(np.argmax(rows["gram"].to_numpy() == rows["gram"].iloc[-1]))
            held = rows.iloc[start:]
            if start:
                yield spans_of_groups(rows.iloc[:start], least)
    if held is not None:
        yield spans_of_groups(held, least)


def corpus_anchors(docs: DataFrame, least: int) -> DataFrame:
    """Anchors of all texts, and as rows without a gram the spans that repeat within their text."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            rows = []
            for doc_id, text_hash, text in docs.itertuples(index=False):
                raw = (text or "").encode("utf-8", "surrogatepass")
                seen, spans = text_anchors(raw, least)
                rows += [(doc_id, text_hash, gram, around, *places)
                         for (gram, around), places in seen.items()]
                rows += [(doc_id, text_hash, None, None, a, b, None, None) for a, b in spans]
            out = pd.DataFrame(rows, columns=[*_TEXT_KEY, "gram", "around", "start", "end",
                                              "anchor", "copies"], dtype=object)
            yield out

    return docs.mapInPandas(find, "doc_id long, text_hash long, gram long, around long, "
                                  "start int, end int, anchor int, copies int")


def _same_text(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    on = (F.col("l.doc_id").eqNullSafe(F.col("r.doc_id"))
          & (F.col("l.text_hash") == F.col("r.text_hash")))
    return left.alias("l").join(right.alias("r"), on, how).select(
        "l.*", *(f"r.{c}" for c in right.columns if c not in _TEXT_KEY))


def with_text(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the bytes from start to end of their text to the rows of ``wanted``."""
    places = wanted.groupBy(*_TEXT_KEY).agg(F.collect_list(F.struct(
        *(c for c in wanted.columns if c not in _TEXT_KEY))).alias("places"))
    cut = F.transform("places", lambda p: F.struct(p.alias("place"), F.substring(
        F.col("raw"), p["start"] + 1, p["end"] - p["start"]).alias("text")))
    raw = texts.select(*_TEXT_KEY, F.col("text").cast("binary").alias("raw"))
    return (_same_text(raw, places).select(*_TEXT_KEY, F.inline(cut))
            .select(*_TEXT_KEY, "place.*", "text"))


def repeated_spans(texts: DataFrame, least: int) -> DataFrame:
    """Spans covered by strings of ``least`` bytes that also start anywhere else in the corpus.

    ``texts`` has doc_id, text_hash and text. Returns doc_id, text_hash, start and end, with
    overlaps; equal rows share their spans. Texts shorter than ``least`` have none.
    """
    if least < GRAM:
        raise ValueError(f"repeats must have at least {GRAM} bytes")
    found = stored(corpus_anchors(texts, least), "anchors")
    place = ["start", "end", "anchor"]
    inside = found.where("gram is null").select(*_TEXT_KEY, "start", "end")
    found = found.where("gram is not null")
    contexts = stored(found.groupBy("gram", "around").agg(
        F.sum("copies").alias("n"), F.min(F.struct(*_TEXT_KEY, *place)).alias("place")), "contexts")
    # equal surroundings need no comparison: all of them repeats
    whole = found.join(contexts.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        *_TEXT_KEY, "start", "end")
    grams = (contexts.groupBy("gram").agg(F.count("*").alias("contexts"), F.min("n").alias("n"))
             .where("contexts > 1 and n = 1").select("gram", "contexts"))
    rivals = contexts.join(grams, "gram").select("place.*", "gram", "contexts")
    spread = F.when(F.col("contexts") > GROUP, F.xxhash64(*_TEXT_KEY, "anchor"))
    compared = stored(
        with_text(texts, rivals).repartition("gram", spread).sortWithinPartitions("gram")
        .mapInPandas(lambda batches: compare_groups(batches, least),
                     "doc_id long, text_hash long, anchor int, start int, end int, passage long"),
        "compared")
    listed = compared.where("passage is not null")
    again = listed.groupBy("passage").count().where(F.col("count") > 1).select("passage")
    common = listed.join(again, "passage").groupBy(*_TEXT_KEY, "anchor").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).drop("anchor")
    return (inside.unionAll(whole).unionAll(common)
            .unionAll(compared.where("passage is null").select(*_TEXT_KEY, "start", "end")))


def mark_repeats(docs: DataFrame, least: int, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """All documents as a struct ``doc`` with ``spans``: the maximal runs of bytes to remove, as
    arrays of starts and ends. The order of the rows plays no part: every copy is removed."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.col(text).alias("text"))
    spans = repeated_spans(texts, least).groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"))
    return _same_text(rows, spans, "left").select("doc", F.struct(
        F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")).alias("spans"))


def cut_spans(text: str | None, starts, ends) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside of the spans, and the spans joined to maximal runs."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    spans = merged(zip(starts, ends)) if starts is not None else []
    kept = zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(raw)])
    return b"".join(raw[a:b] for a, b in kept), spans


@F.pandas_udf(REPORT)
def removal_report(text: pd.Series, spans: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for t, starts, ends in zip(text, spans["starts"], spans["ends"]):
        kept, runs = cut_spans(t, starts, ends)
        removed = sum(b - a for a, b in runs)
        rows.append((len(kept) + removed, removed, len(runs), hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, spans: pd.DataFrame) -> pd.Series:
    """The text without its repeats; a character that a span cuts in two goes as well."""
    return pd.Series([t if starts is None else cut_spans(t, starts, ends)[0].decode("utf-8", "ignore")
                      for t, starts, ends in zip(text, spans["starts"], spans["ends"])], dtype=object)


def remove_repeats(docs: DataFrame, least: int) -> DataFrame:
    """The documents with all columns, their texts without repeated passages."""
    return mark_repeats(docs, least).select(
        *(kept_text("doc.text", "spans").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c)
          for c in docs.columns))
