"""Mix sources to target weights, counted in words.

Every document gets a hash-random key. Within a source, documents are taken in key order until
the source's budget of words is used up; a budget above the size of the source repeats it. The
prefix sums are built from the totals of key ranges, and only the one range that holds the cut is
looked at row by row, so a source with a third of all documents is no burden for any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges per source, as a power of two.
RANGE_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """The words to take from each source; ``sizes`` has one row (source, source_size) each.

    Sources in the order of their names (NULL last) get the weights in turn. ``share`` times all
    words is split by weight; no source gives more than ``most`` times its size, and what it
    cannot give is split among the others again.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (number % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # in the order in which sources reach their limit, the words and weights left for the rest
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    filled = (sizes.withColumns({"number": number, "weight": weight, "limit": limit})
              .withColumn("level", level)
              .withColumn("level", F.when(F.col("limit") > F.col("level") * F.col("weight"),
                                          F.col("level"))))
    return filled.select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.max("level").over(everything) * F.col("weight"), "limit"))
        .alias("target"))


def mixing_plan(rows: DataFrame, weights: Sequence[float], share: float,
                most: float) -> DataFrame:
    """One row per source: its target and where its last pass ends.

    ``rows`` has source, key and size. Columns: source, source_size, target, passes (whole
    repeats), cut_key (NULL: no further pass) and cut_words (words of each document at the cut).
    """
    bucket = F.shiftrightunsigned("key", 64 - RANGE_BITS)
    ranges = stored(rows.groupBy("source", bucket.alias("bucket"))
                    .agg(F.sum("size").alias("words")), "key-ranges")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    plan = stored(targets.withColumn("passes", F.when(
        F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("passes") * F.col("source_size")), "targets")
    up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_source = F.col("p.source").eqNullSafe(F.col("r.source"))
    cut_range = (ranges.withColumn("end", F.sum("words").over(up_to)).alias("r")
                 .join(plan.alias("p"), same_source)
                 .where("end - words < rest and rest <= end")
                 .select("r.source", "bucket", (F.col("rest") - F.col("end") + F.col("words"))
                         .alias("rest")))
    inside = Window.partitionBy("source").orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cuts = (rows.withColumn("bucket", bucket).alias("r")
            .join(cut_range.alias("p"), same_source & (F.col("p.bucket") == F.col("r.bucket")))
            .groupBy("r.source", "key", "rest")
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
            .withColumn("end", F.sum("words").over(inside))
            .where("end - words < rest and rest <= end")
            .select("source", F.col("key").alias("cut_key"),
                    F.expr("(rest - end + words) div n").alias("cut_words")))
    return plan.alias("p").join(cuts.alias("r"), same_source, "left").select(
        "p.source", "source_size", "target", "passes", "cut_key", "cut_words")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: float,
                size: Column, source: str = "source", key: Column | None = None) -> DataFrame:
    """Each document as a struct ``doc`` with size, source_size, target and taken (words).

    ``size`` counts the words of a document, ``key`` is its random key (by default a hash of
    doc_id and size). ``taken`` repeats a document once per pass; the document at the cut gives
    only its first words, so a source meets its target to the word (but for the remainder when
    several documents share the cut key). The same rows give the same mix. An empty table
    gives an empty result.
    """
    key = F.xxhash64("doc_id", size) if key is None else key
    named = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"),
                        size.alias("size"), key.alias("key"))
    rows = stored(named.select("source", "size", "key"), "word-counts")
    plan = stored(mixing_plan(rows, weights, share, most), "mixing-plan")
    # keys run as unsigned numbers, as the key ranges do
    unsigned = lambda k: F.col(k).bitwiseXOR(F.lit(-2 ** 63))
    last = (F.when(F.col("cut_key").isNull(), 0)
            .when(unsigned("key") < unsigned("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0))
    return (named.alias("r").join(plan.alias("p"), F.col("p.source").eqNullSafe(F.col("r.source")))
            .select("doc", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float, most: float,
                    text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself, with the columns of ``docs``: documents left out are gone, repeated ones
    come once per pass. All texts are whole: the document at the cut of its source comes once more if
    at least half of it was taken, so a source misses its target by half of that document at most.

    A document without words adds nothing to any budget and is kept once.
    """
    mixed = mix_sources(docs, weights, share, most, word_count(text), source,
                        F.xxhash64("doc_id", text))
    copies = F.expr("if(size = 0, 1, (2 * taken + size) div greatest(2 * size, 1))").cast("int")
    return mixed.select(F.explode(F.array_repeat("doc", copies)).alias("doc")).select("doc.*")
