"""Personal bests kept current while workouts stream in.

Every micro-batch is stored, and the sessions that it touches are worked out again from all their
events, so late, repeated or corrected events lead to the same result as in order. The best set of
each session and exercise replaces what the session counted for before; a best that rested on a set
that was edited or deleted is thereby taken back. Then the bests of the users concerned are written.

Each batch writes folders of its own, named by its number. A batch that is run again after a stop
overwrites them, and readers take the newest rows of each session or user.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.workouts import personal_bests
from bramble.sources.files import write_parquet
from bramble.streaming.common import batches, newest

#: Events that one task works out again, and the shuffled bytes it reads; sorting takes many times as much memory.
TASK_EVENTS, TASK_BYTES = 100_000, "8m"

BESTS_SCHEMA = ("user_id long, exercise_name string, best_before decimal(5,2), max_weight decimal(5,2), "
                "improved boolean")


def start_bests(records: DataFrame, exercises: DataFrame, out_dir: str) -> None:
    """Write the bests before the stream as its batch -1."""
    bests = personal_bests(records, exercises).select(
        F.col("user_id").cast("long"), "exercise_name", F.col("max_weight").alias("best_before"), "max_weight",
        F.lit(False).alias("improved"))
    write_parquet(bests, os.path.join(out_dir, "bests", "batch=-1"))


def keep_tasks_small(spark: SparkSession, events: int) -> None:
    """Let the number of tasks, not their memory, grow with the events. ``spark`` is the stream's own session."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), events // TASK_EVENTS + 1)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)


def bests_update(out_dir: str, done_sets: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """The step for one micro-batch of events.

    ``done_sets`` gives the sets that count among the events of whole sessions: session_id, user_id,
    exercise_name and weight.
    """
    folder = lambda name: os.path.join(out_dir, name)

    def update(events: DataFrame, batch: int) -> None:
        spark = events.sparkSession
        write_parquet(events, os.path.join(folder("events"), f"batch={batch}"))
        stored = spark.read.schema(events.schema).parquet(os.path.join(folder("events"), f"batch={batch}"))
        touched = stored.select("session_id").distinct()
        known = spark.read.schema(events.schema).parquet(folder("events"))
        keep_tasks_small(spark, known.count())
        whole = known.join(touched, "session_id", "left_semi")
        best = done_sets(whole).groupBy("session_id", "user_id", "exercise_name").agg(F.max("weight").alias("weight"))
        # A session without such sets keeps one row without exercise, which replaces its earlier rows.
        write_parquet(touched.join(best, "session_id", "left"), os.path.join(folder("sessions"), f"batch={batch}"))

        users = stored.select("user_id").distinct()
        added = newest(batches(spark, folder("sessions"), "session_id long, user_id long, exercise_name string, "
                                                          "weight decimal(5,2)"), "session_id")
        added = added.join(users, "user_id", "left_semi").groupBy("user_id", "exercise_name") \
            .agg(F.max("weight").alias("added"))
        before = spark.read.parquet(os.path.join(folder("bests"), "batch=-1")).join(users, "user_id", "left_semi") \
            .select("user_id", "exercise_name", "best_before")
        bests = before.join(added, ["user_id", "exercise_name"], "full").select(
            "user_id", "exercise_name", "best_before", F.greatest("best_before", "added").alias("max_weight"),
            F.coalesce(F.col("added") > F.col("best_before"), F.col("best_before").isNull()).alias("improved"))
        # A user all of whose bests were taken back keeps one row without exercise.
        write_parquet(users.join(bests, "user_id", "left").where(F.col("user_id").isNotNull()),
                      os.path.join(folder("bests"), f"batch={batch}"))

    return update


def current_bests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bests of all users after the last batch."""
    rows = newest(batches(spark, os.path.join(out_dir, "bests"), BESTS_SCHEMA), "user_id")
    return rows.where(F.col("exercise_name").isNotNull()).drop("batch")
