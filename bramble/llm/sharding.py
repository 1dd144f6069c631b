"""Contiguous shards of near-equal bytes, cut from prefix sums over the whole table.

Rows are range-partitioned by their order column. The totals of the partitions give every
partition the number of bytes before it, and a running sum inside each partition completes the
prefix sum of every row, so no task sees more than its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored


def text_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text and one byte for the line end that follows it; NULL counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_slots(rows: DataFrame, shards: int, order_by: str = "doc_id",
                size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0) to narrow rows.

    A row belongs to the shard in which the middle of its bytes falls, so a shard misses an equal
    share by less than one row. Rows are ordered by ``order_by`` (NULL first), ties by the other
    columns; equal rows are interchangeable. An empty table gives an empty result. Existing
    columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    order = [order_by, *(c for c in rows.columns if c != order_by)]
    columns = [F.col(f"row.{c}").alias(c) for c in rows.columns]
    # the range bounds are sampled, so the partition of each row is written down once
    placed = stored(rows.repartitionByRange(*order)
                    .select(F.struct(*rows.columns).alias("row"),
                            F.spark_partition_id().alias("part")), "ranges")
    totals = placed.groupBy("part").agg(F.sum(f"row.{size}").alias("bytes"),
                                        F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy(*(F.col(f"row.{c}") for c in order))
    end = F.col("bytes_before") + F.sum(f"row.{size}").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.greatest(end - F.expr(f"row.{size} div 2") - 1, F.lit(0))
    numbered = placed.join(offsets, "part").select(
        "row", (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        F.least(F.floor(middle / (F.col("all_bytes") / shards)), F.lit(shards - 1))
        .cast("int").alias("shard"))
    firsts = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(firsts, "shard").select(
        *columns, "shard", (F.col("place") - F.col("first")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int, text: str = "text",
                    order_by: str = "doc_id") -> DataFrame:
    """Add the column ``shard`` to whole documents without moving their texts.

    The shards are contiguous in ``order_by``, so the first value of each one (at most ``shards``
    of them) decides the shard of every document. Documents that repeat an ``order_by`` value
    stay together; NULL goes to the first shard. All other columns are kept as they are, but an
    existing ``shard`` is replaced.
    """
    sizes = docs.select(F.col(order_by).alias("key"), text_size(text).alias("size"))
    firsts = (shard_slots(sizes, shards, "key").where(F.col("key").isNotNull())
              .groupBy("shard").agg(F.min("key").alias("first")).collect())
    shard = F.lit(0)
    for row in sorted(firsts, key=lambda r: r["shard"]):
        shard = F.when(F.col(order_by) >= F.lit(row["first"]), row["shard"]).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))
