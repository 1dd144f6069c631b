"""Landing of the workout event feed: one copy per event, valid events written by event date,
invalid ones to a quarantine table, resumable after a stop with no loss and no doubles.

Delivery repeats are removed without streaming state: each micro-batch is deduplicated in
itself and then anti-joined with the rows already landed for the event dates it touches
(partition pruning reads only those dates). A batch that is re-run after a failure finds its
own rows already landed and adds nothing, so the sink is idempotent; and since no watermark
is involved, an event that arrives days late is still landed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.timefmt import utc_date
from bramble.operators.workouts import ACTIONS, SET_ACTIONS
from bramble.streaming.common import file_stream, run_to_end

EVENT_COLUMNS = ["user_id", "session_id", "seq", "ts", "action", "exercise", "set_id", "weight", "reps"]
EVENT_KEY = ["session_id", "seq"]


def event_is_valid() -> Column:
    """A known action (exact, lower case); set actions also need a set id and an exercise.

    Never NULL, so every event lands in exactly one of the two tables.
    """
    act = F.col("action")
    needs_set = act.isin(*SET_ACTIONS)
    ok = act.isin(*ACTIONS) & (~needs_set | (F.col("set_id").isNotNull() & F.col("exercise").isNotNull()))
    return F.coalesce(ok, F.lit(False))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _append_new(batch: DataFrame, path: str) -> None:
    """Append the rows of ``batch`` whose key is not yet in the table at ``path``."""
    spark = batch.sparkSession
    if _path_exists(spark, path):
        dates = [r[0] for r in batch.select("event_date").distinct().collect()]
        landed = spark.read.schema(batch.schema).parquet(path).where(F.col("event_date").isin(dates)) \
            .select("event_date", *EVENT_KEY)
        batch = batch.join(landed, ["event_date", *EVENT_KEY], "left_anti")
    batch.write.mode("append").partitionBy("event_date").parquet(path)


def land_batch(batch: DataFrame, events_path: str, quarantine_path: str) -> None:
    """One micro-batch: dedupe, split valid from invalid, append what is new to each table.

    One range shuffle on (event_date, session_id, seq) serves both the dedupe (copies of an
    event are equal, so they share a date) and the partitioned write: each task holds a run
    of consecutive dates, so a batch writes about one file per date and task range instead of
    one per date in every task, and a date with a large share of the events still spreads
    over several tasks. The batch is persisted once because both tables read it.
    """
    rows = batch.select(*EVENT_COLUMNS).withColumn("event_date", utc_date(F.col("ts"))) \
        .repartitionByRange("event_date", *EVENT_KEY) \
        .dropDuplicates(["event_date", *EVENT_KEY]).withColumn("_ok", event_is_valid())
    rows = rows.persist()
    try:
        _append_new(rows.where(F.col("_ok")).drop("_ok"), events_path)
        _append_new(rows.where(~F.col("_ok")).drop("_ok"), quarantine_path)
    finally:
        rows.unpersist()


def ingest_events(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Land every event file under ``source`` into ``out_dir``/events and ``out_dir``/quarantine.

    ``out_dir``/checkpoint records the files already consumed; running again with the same
    ``out_dir`` picks up only files that arrived since. Returns the two table paths.
    """
    events_path = os.path.join(out_dir, "events")
    quarantine_path = os.path.join(out_dir, "quarantine")
    stream = file_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda b, _: land_batch(b, events_path, quarantine_path))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    run_to_end(writer)
    return events_path, quarantine_path


LANDED_SCHEMA = ("user_id BIGINT, session_id BIGINT, seq BIGINT, ts TIMESTAMP, action STRING, "
                 "exercise STRING, set_id BIGINT, weight STRING, reps STRING, event_date DATE")


def landed_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The landed events table (or the quarantine table) with its columns in feed order.

    Read with the fixed schema, so a table that has received no row yet reads as empty.
    """
    return spark.read.schema(LANDED_SCHEMA).parquet(events_path).select(*EVENT_COLUMNS, "event_date")
