"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most four bits differ in at most one
bit of some segment when the bits are cut into three segments. So each fingerprint is indexed under
its segments with one bit deleted at a time: fingerprints within reach of each other meet under at
least one such variant, where the distance of the whole fingerprints is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.components import connected_components
from bramble.llm.tables import stored

SEED = 42
#: Fingerprints that one task compares at a time; a larger bucket is dealt out in blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote of the bits of all shingle hashes, as a signed 64-bit number.

    Words are split at ASCII white space and lower-cased in A-Z only. A text with fewer words than
    a shingle is one shingle; a text without words, or NULL, has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    ends = ends[-n:]
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in
                           zip(starts[at:min(at + 8192, n)].tolist(), ends[at:at + 8192].tolist())],
                          "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str | Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _signed(x: int) -> int:
    return x - 2 ** 64 if x >= 2 ** 63 else x


def segments(distance: int) -> list[list[int]]:
    """The bits of as few segments as leave one of them with at most one differing bit."""
    return [s.tolist() for s in np.array_split(np.arange(64), distance // 2 + 1)]


def variant_masks(distance: int) -> list[int]:
    """For each segment and each of its bits: the mask that keeps the rest of the segment."""
    return [_signed(sum(1 << b for b in s) & ~(1 << bit)) for s in segments(distance) for bit in s]


def star_links(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every fingerprint to the smallest one that it can reach in steps of ``distance``.

    ``fingerprints`` are sorted and distinct. What has been reached is compared no more, so a dense
    group costs little and gives one link for each member instead of one for each pair.
    """
    rest, roots, members = fingerprints, [], []
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            near = np.bitwise_count((rest ^ reached.pop()).view(np.uint64)) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                roots.append(np.full(found.size, root))
                members.append(found)
    empty = [np.empty(0, np.int64)]
    return np.concatenate(roots or empty), np.concatenate(members or empty)


def bucket_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links inside each run of equal (variant, kept, low, high); rows come sorted by these and
    the fingerprint. A run that goes on in the next batch is held back until it is complete."""
    keys, held = ["variant", "kept", "low", "high"], None

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy()
        first = np.flatnonzero(np.concatenate(([True], (np.diff(rows[keys].to_numpy(), axis=0)
                                                        != 0).any(1))))
        sizes = np.diff(np.append(first, len(prints)))
        run = np.repeat(np.arange(len(first)), sizes)
        a, b = [], []
        few = sizes <= 8
        for step in range(1, 8):  # small buckets: all at once, each row with the step-th after it
            near = np.flatnonzero((run[step:] == run[:-step]) & few[run[step:]])
            near = near[np.bitwise_count((prints[near] ^ prints[near + step]).view(np.uint64))
                        <= distance]
            a.append(prints[near])
            b.append(prints[near + step])
        for at, size in zip(first[~few], sizes[~few]):
            x, y = star_links(np.unique(prints[at:at + size]), distance)
            a.append(x)
            b.append(y)
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if rows.empty:
            continue
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(last) - int(last.sum())
        held = rows.iloc[start:]
        if start:
            yield links(rows.iloc[:start])
    if held is not None:
        yield links(held)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``distance`` bits of each other.

    Two fingerprints in reach are linked directly or through others in reach.
    """
    whole = [_signed(sum(1 << b for b in s)) for s in segments(distance)]
    keep = lambda masks: F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("variant", "kept")
    # a bucket joins the fingerprints of two segment values, so it is large only if one of them is
    common = (prints.select(keep(whole)).groupBy("variant", "kept").count()
              .where(F.col("count") > BLOCK // 2))
    masks = variant_masks(distance)
    shorter = F.array(*(F.struct(
        F.lit(i).alias("variant"), F.col("kept").bitwiseAND(F.lit(m)).alias("kept"),
        F.lit(next(k for k, s in enumerate(whole) if m & s == m)).alias("segment"))
        for i, m in enumerate(masks)))
    large = stored(common.withColumnRenamed("variant", "of").select("of", "count",
                                                                    F.explode(shorter).alias("v"))
                   .where("of = v.segment").groupBy("v.variant", "v.kept")
                   .agg((F.sum("count") / (BLOCK // 2) + 1).cast("int").alias("blocks")),
                   "large-buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    # every two blocks of a large bucket meet in one task
    dealt = (prints.select("fingerprint", keep(masks)).join(large, ["variant", "kept"], "left")
             .select("fingerprint", "variant", "kept", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
                     .alias("other"))
             .select("variant", "kept", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "fingerprint"))
    keys = ["variant", "kept", "low", "high"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
            .mapInPandas(lambda batches: bucket_links(batches, distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int, distance: int, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """The near-duplicate group of every document: doc_id, text_hash, fingerprint, root, component_id.

    A group is all that can be reached over fingerprints which differ in at most ``distance`` bits.
    ``root`` is one of its fingerprints and tells it from all other groups; ``component_id`` is its
    smallest doc_id (NULL only if no document of the group has an id). Repeated rows stay; empty
    texts have equal fingerprints and form a group like any other.
    """
    docs = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                              fingerprint_column(text, shingle).alias("fingerprint")),
                  "fingerprints")
    prints = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = stored(connected_components(near_links(prints.select("fingerprint"), distance)),
                   "near-groups")
    grouped = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(groups, "root").select("fingerprint", "root", "component_id"),
                   "groups")
    return docs.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root",
                                                  "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the smallest doc_id.

    Among rows of the group that share this doc_id, or if none has an id, the one with the smallest
    hash of its text stays, and any one of equal rows. Ids need not be unique or present: documents
    of different groups never replace each other.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    rows = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root", "doc_id", "text_hash").count())
    kept = stored(rows.groupBy("root").agg(F.min(F.struct("text_hash", "doc_id", "count"))
                                           .alias("row")).select("row.*"), "kept")
    same = (F.col("doc.doc_id").eqNullSafe(F.col("kept.doc_id"))
            & (F.xxhash64("doc.text") == F.col("kept.text_hash")))
    chosen = lambda which: docs.alias("doc").join(kept.where(which).alias("kept"), same,
                                                  "left_semi")
    once = chosen("count = 1")
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return once
    return once.unionAll(chosen("count > 1").dropDuplicates(["doc_id", "text"]))
