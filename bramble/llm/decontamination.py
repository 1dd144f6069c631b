"""Find and remove benchmark passages in training documents.

The word windows of all benchmark items form one hash set. Every window of every document is
looked up in it, and a hit counts only if the words themselves are equal. Windows that start close
together share the words in their middle, so one lookup of these words rules out all of them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.tables import stored

#: Letters and digits. Classes that name them match several times faster than one that lists the
#: ranges of all other characters.
LETTER = r"\p{Alnum}\P{ASCII}"
WORD = f"[{LETTER}]+"
#: Up to this many benchmark windows (well under 100 MB) the hash set is sent to all executors;
#: a larger one is joined by shuffling.
BROADCAST_WINDOWS = 200_000


def lower_ascii(text: str | Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def words(text: str | Column) -> Column:
    """Lower-cased runs of letters and digits, any non-ASCII character being a letter."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def window(all_words: str, start: Column, length: Column | int) -> Column:
    return F.slice(F.col(all_words), start, length)


def benchmark_windows(items: DataFrame, n: int, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The distinct windows of all items: window, length, hash and the items that have it.

    A window is ``n`` consecutive words; an item with fewer words is one window. Items without
    words or without an id have none.
    """
    item = items.select(F.col(item_id).alias("item"), words(text).alias("words"))
    length = F.least(F.size("words"), F.lit(n))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (item.where((F.size("words") > 0) & F.col("item").isNotNull())
            .select("item", F.explode(F.transform(starts, lambda i: window("words", i, length)))
                    .alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select("window", F.size("window").alias("length"),
                    F.xxhash64(F.filter(word_hashes("window"), lambda _, k: k % 2 == 0))
                    .alias("hash"), "items"))


def word_hashes(all_words: str | Column) -> Column:
    return F.transform(all_words, lambda word: F.xxhash64(word))


def word_count(text: str | Column) -> Column:
    """Number of words, without cutting them out."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def window_hashes(hashes: str, length: int) -> Column:
    """Start, length and hash of every window of ``length`` words, from the hashes of the words.

    Every second word is enough to look a window up, as its words are compared afterwards. The hash
    of several values is that of an array of them, which would have to be cut out first.
    """
    starts = F.sequence(F.lit(1), F.size(hashes) - (length - 1))
    hashed = F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"),
        F.xxhash64(*(F.get(F.col(hashes), i + (k - 1)) for k in range(0, length, 2))).alias("hash")))
    return F.when(F.size(hashes) >= length, hashed).otherwise(
        F.array().cast("array<struct<start:int,length:int,hash:bigint>>"))


def window_step(length: Column | int) -> Column | int:
    """How many windows in a row are ruled out at once; they share ``length - step + 1`` words."""
    return F.ceil(length / 2).cast("int") if isinstance(length, Column) else -(-length // 2)


def passages(all_words: str, length: int) -> Column:
    """Overlapping passages that hold every window of ``length`` words once: number of the first
    word, length of the windows, hash of the words that all windows of the passage share, words.
    Behind the last word of a document the words are NULL.
    """
    step = window_step(length)
    starts = F.sequence(F.lit(1), F.size(all_words) - (length - 1), F.lit(step))

    def cut(i: Column) -> Column:
        # Not with slice, which goes through the whole document each time.
        near = [F.get(F.col(all_words), i + (k - 1)) for k in range(length + step - 1)]
        return F.struct(i.alias("first"), F.lit(length).alias("size"),
                        F.xxhash64(*near[step - 1:length]).alias("shared"),
                        F.array(*near).alias("passage"))

    return F.when(F.size(all_words) >= length, F.transform(starts, cut)).otherwise(
        F.array().cast("array<struct<first:int,size:int,shared:bigint,passage:array<string>>>"))


def shared_words(windows: DataFrame) -> DataFrame:
    """The hashes that a passage with one of ``windows`` can have."""
    step = window_step(F.col("length"))
    return windows.select(F.explode(F.transform(F.sequence(F.lit(1), step), lambda i: F.xxhash64(
        window("window", i, F.col("length") - step + 1)))).alias("shared")).distinct()


def find_benchmark_words(docs: DataFrame, items: DataFrame, n: int = 10, doc_id: str = "doc_id",
                         text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Per document (doc_id, text_hash): the word spans of benchmark windows and their items.

    Only documents with a hit are returned: ``spans`` (array of start from 1 and length) and
    ``items`` (ids, each once). Equal rows share one result.
    """
    index = stored(benchmark_windows(items, n, item_id, "text"), "benchmark-windows")
    lengths = sorted(r["length"] for r in index.select("length").distinct().collect())
    found, shared = index.withColumnRenamed("length", "of"), shared_words(index)
    if index.count() <= BROADCAST_WINDOWS:
        found, shared = F.broadcast(found), F.broadcast(shared)
    scanned = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                          words(text).alias("words"))
    likely = (scanned.select("doc_id", "text_hash", F.inline(F.concat(
                  *(passages("words", length) for length in lengths or [n]))))
              .join(shared, "shared", "left_semi").withColumn("passage", F.array_compact("passage"))
              .withColumn("hashes", word_hashes("passage")))
    hashes = F.coalesce(*(F.when(F.col("size") == length, window_hashes("hashes", length))
                          for length in lengths or [n]))
    hits = (likely.select("doc_id", "text_hash", "first", "passage", F.inline(hashes))
            .join(found, "hash")
            .where((F.col("of") == F.col("length"))
                   & (window("passage", F.col("start"), F.col("length")) == F.col("window")))
            .withColumn("start", F.col("first") + F.col("start") - 1))
    return hits.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def covered_words(spans: str | Column) -> Column:
    """How many words lie in at least one of the spans."""
    state = F.struct(F.lit(1).alias("next"), F.lit(0).cast("long").alias("n"))

    def add(a: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        return F.struct(F.greatest(a["next"], end).alias("next"),
                        (a["n"] + F.greatest(end - F.greatest(a["next"], s["start"]), F.lit(0)))
                        .cast("long").alias("n"))

    return F.aggregate(F.array_sort(spans), state, add, lambda a: a["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hits = find_benchmark_words(docs, items, n).select("doc_id", "text_hash").alias("hit")
    return docs.alias("doc").join(
        hits, F.col("doc.doc_id").eqNullSafe(F.col("hit.doc_id"))
        & (F.xxhash64("doc.text") == F.col("hit.text_hash")), "left_anti")


def remove_benchmark_spans(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """All documents; from those with benchmark windows the words of the windows are cut out,
    together with the characters between them and before the next word.
    """
    hits = find_benchmark_words(docs, items, n).select("doc_id", "text_hash", "spans").alias("hit")
    head = F.regexp_extract(F.col("doc.text"), f"^[^{LETTER}]*", 0)
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(f"{WORD}[^{LETTER}]*"), F.lit(0))
    hit = F.array_distinct(F.flatten(F.transform(
        "hit.spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), hit)
    cut = F.concat(head, F.array_join(F.transform(kept, lambda i: F.element_at(pieces, i)), ""))
    return docs.alias("doc").join(
        hits, F.col("doc.doc_id").eqNullSafe(F.col("hit.doc_id"))
        & (F.xxhash64("doc.text") == F.col("hit.text_hash")), "left").select(
        *(F.when(F.col("hit.spans").isNull(), F.col("doc.text")).otherwise(cut).alias(c)
          if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))
