"""Ordering, ranking and paging.

Row order is not a property of a DataFrame, so every ordered result carries an explicit
``position`` column. Two ways to number rows:

* ``small_positions`` uses one global window. Spark runs it in a single task, so it is only
  for results whose size is bounded by a number of groups (answers, countries, columns).
* ``positions`` numbers arbitrarily large results without a single task: the rows are range
  partitioned on a total order, checkpointed to the shared folder (so numbering survives the
  loss of an executor and both passes see the same partitions), counted per partition, and
  each row's position is its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.text import col_of
from bramble.session import durable


def small_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partition_by: Sequence[str | Column] = ()) -> DataFrame:
    """1-based ``row_number`` in ``order``, optionally per group, for bounded results."""
    w = Window.orderBy(*order)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def positions(df: DataFrame, order: Sequence[Column], name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """1-based BIGINT positions over the whole of ``df`` in ``order``.

    ``order`` must be a total order (end it with a unique key) so the numbering is repeatable.
    Work and memory per task are bounded by the range partition size, not the result size.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = durable(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = ranged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return out.withColumn(name, (F.col("_offset") + local + 1).cast("bigint")).drop("_pid", "_mid", "_offset")


def priority_key(c: str | Column, priority: Sequence[str]) -> Column:
    """Index of the value in ``priority`` (1-based), NULL when not listed (sort it last)."""
    return F.nullif(F.array_position(F.array(*[F.lit(p) for p in priority]), col_of(c)), F.lit(0))


def priority_order(c: str | Column, priority: Sequence[str]) -> list[Column]:
    """Listed values first in list order, then the rest by text."""
    return [priority_key(c, priority).asc_nulls_last(), col_of(c).asc()]


def range_label_key(c: str | Column) -> Column:
    """Leading number of a range label: '<n' first, 'a-b'/'a–b' and 'a+' by a, 'More than n' by n.

    Labels with no number give NULL and sort last.
    """
    s = col_of(c)
    lead = F.regexp_extract(s, r"^\s*([0-9]+(\.[0-9]+)?)", 1)
    more = F.regexp_extract(s, r"^\s*More than\s+([0-9]+(\.[0-9]+)?)", 1)
    return (F.when(s.startswith("<"), F.lit(float("-inf")))
            .when(lead != "", lead.try_cast("double"))
            .when(more != "", more.try_cast("double")))


def range_label_order(c: str | Column) -> list[Column]:
    return [range_label_key(c).asc_nulls_last(), col_of(c).asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps only its own top k,
    so nothing unbounded reaches one task.
    """
    head = df.orderBy(*order).limit(k)
    return small_positions(head, order, name)


def paginate(df: DataFrame, order: Sequence[Column], offset: int, limit: int,
             position_col: str = "position") -> DataFrame:
    """One page (rows ``offset+1 .. offset+limit`` in ``order``) plus ``total_count``.

    The page comes from a top-(offset+limit) and the count from a global aggregate; an empty
    page gives exactly one row with NULL columns and the total.
    """
    total = df.agg(F.count(F.lit(1)).alias("total_count")).withColumn("_page", F.lit(1))
    head = top_k(df, order, offset + limit, position_col).where(F.col(position_col) > offset)
    cols = list(head.columns)
    # The page holds at most offset + limit rows, so it is broadcast to the one-row total.
    page = total.join(F.broadcast(head.withColumn("_page", F.lit(1))), "_page", "left")
    return page.select(*cols, "total_count")
