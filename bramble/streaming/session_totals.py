"""Activity sessions per user from the event stream: add events at most ``gap`` apart belong to
one session (an idle gap replaces the Finish button). Totals per session: set count,
heaviest weight and volume.

Time is cut into ranges, and every task works on one user's events of one range, so a user with a
large share of all events is spread over as many tasks as there are days in their history. Each
micro-batch is stored, and the ranges that it touches are worked out again from all their events.
Late events and repeated deliveries therefore lead to the same result as in order, at any age, and
no state of old sessions has to be kept in memory for them.

``current_sessions`` joins the parts of a session that crosses the border of a range. It orders the
parts of a user, of which there can be no more than gaps fit into the time that the feed covers,
however many events there are.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators.workouts import parse_set_values
from bramble.sources.files import write_parquet
from bramble.streaming.common import batches, interval_ms, newest

EVENTS = "user_id long, session_id long, seq long, ts_us long, weight long, reps long, range long"
PARTS = "user_id long, range long, start_us long, end_us long, n_sets long, max_weight long, volume long"


def sessions_of(rows: DataFrame, group: list[str], start: Column, end: Column, gap_us: int) -> DataFrame:
    """``rows`` with the column session, which counts up within each group wherever more than
    ``gap_us`` lie between the start of a row and the latest end before it."""
    order = Window.partitionBy(*group).orderBy(start)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("_new", F.when(start - reach > gap_us, 1).otherwise(0))
    return marked.withColumn("session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def sessions_update(out_dir: str, gap: str = "30 minutes", range_length: str = "1 day") -> Callable[[DataFrame, int], None]:
    """The step for one micro-batch of events. A batch that is run again after a stop overwrites
    what it wrote before. ``range_length`` may not be shorter than ``gap``."""
    gap_us, range_us = interval_ms(gap) * 1000, interval_ms(range_length) * 1000
    if range_us < gap_us:
        raise ValueError(f"ranges of {range_length} are shorter than the gap of {gap}")
    events_dir, parts_dir = os.path.join(out_dir, "events"), os.path.join(out_dir, "parts")

    def update(events: DataFrame, batch: int) -> None:
        spark = events.sparkSession
        weight, reps = parse_set_values(F.col("weight"), F.col("reps"))
        ts = F.unix_micros("ts")
        adds = events.where(F.col("action") == "add").select(
            "user_id", "session_id", "seq", ts.alias("ts_us"), weight.cast("long").alias("weight"),
            reps.cast("long").alias("reps"), F.floor(ts / range_us).cast("long").alias("range"))
        # in order of time, so that later batches skip the files and row groups of other ranges
        write_parquet(adds.repartitionByRange("range", "user_id").sortWithinPartitions("range"),
                      os.path.join(events_dir, f"batch={batch}"))
        touched = spark.read.schema(EVENTS).parquet(os.path.join(events_dir, f"batch={batch}")) \
            .select("user_id", "range").distinct()
        # one number per range of the calendar, however many events there are
        ranges = [r["range"] for r in touched.select("range").distinct().collect()]
        stored = spark.read.schema(EVENTS).parquet(events_dir).where(F.col("range").isin(ranges)) \
            .join(touched, ["user_id", "range"], "left_semi").dropDuplicates(["user_id", "range", "session_id", "seq"])
        write_parquet(sessions_of(stored, ["user_id", "range"], F.col("ts_us"), F.col("ts_us"), gap_us)
                      .groupBy("user_id", "range", "session").agg(
            F.min("ts_us").alias("start_us"), F.max("ts_us").alias("end_us"), F.count(F.lit(1)).alias("n_sets"),
            F.greatest(F.max("weight"), F.lit(0)).alias("max_weight"),
            F.sum(F.col("weight") * F.col("reps")).alias("volume")).drop("session"),
            os.path.join(parts_dir, f"batch={batch}"))

    return update


def current_sessions(spark: SparkSession, out_dir: str, gap: str = "30 minutes") -> DataFrame:
    """All sessions after the last batch."""
    parts = newest(batches(spark, os.path.join(out_dir, "parts"), PARTS), "user_id", "range")
    whole = sessions_of(parts, ["user_id"], F.col("start_us"), F.col("end_us"), interval_ms(gap) * 1000) \
        .groupBy("user_id", "session").agg(
            F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.sum("n_sets").alias("n_sets"),
            F.max("max_weight").alias("max_weight"), F.sum("volume").alias("volume"))
    return whole.select(
        "user_id", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"),
        F.expr("(end_us - start_us) div 1000000").alias("duration_sec"), "n_sets", "max_weight", "volume")
