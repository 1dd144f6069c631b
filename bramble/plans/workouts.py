"""Workout jobs: catalog and personal bests, schema checks, the set-event log replay
(current sets, rest timer, exercise and session summaries) and write-back of finished sets."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.numbers import INTEGER_PATTERN
from bramble.functions.text import strip_ws
from bramble.functions.timefmt import utc_date
from bramble.operators import workouts as W
from bramble.operators.constraints import check_constraints, clean_remainder
from bramble.operators.filters import fetch
from bramble.operators.ordering import positions
from bramble.operators.suggestions import suggest_items
from bramble.session import durable, scratch_path
from bramble.sources.files import write_parquet
from bramble.sources.sql_dump import import_dump
from bramble.sources.tables import read_table

LOG = logging.getLogger(__name__)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def exercise_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.exercise_catalog(_t(spark, tables_dir, "exercises"), _t(spark, tables_dir, "body_parts"))


def exercises_by_body_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.exercises_by_body_part(exercise_catalog(spark, tables_dir))


def exercises_in_body_parts(spark: SparkSession, tables_dir: str,
                            selected: Sequence[str] = ("Legs", "Core")) -> DataFrame:
    return W.items_in_categories(exercise_catalog(spark, tables_dir), list(selected))


def personal_bests(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    return W.personal_bests(_t(spark, tables_dir, "records"), _t(spark, tables_dir, "exercises"), user_id)


def training_log_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.log_book(_t(spark, tables_dir, "records"), _t(spark, tables_dir, "exercises"))


def training_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.training_balance(*[_t(spark, tables_dir, name) for name in ("records", "exercises", "body_parts")])


def exercise_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return suggest_items(_t(spark, tables_dir, "records"), _t(spark, tables_dir, "exercises"), k)


def workout_dump_import(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """Load a dump of the workout database into typed tables under ``out_dir``.

    Returns every stored row as text: table_name, row_id (its first column) and cells (all columns).
    """
    tables = import_dump(spark, dump_path, out_dir)
    text = [table.select(F.lit(name).alias("table_name"), F.col(table.columns[0]).cast("string").alias("row_id"),
                         F.array(*[F.col(c).cast("string") for c in table.columns]).alias("cells"))
            for name, table in tables.items()]
    return reduce(DataFrame.unionByName, text)


def records_fetch(spark: SparkSession, tables_dir: str,
                  columns: Sequence[str] = ("r_logId", "r_exerciseId", "r_weight", "r_reps"),
                  conditions: Mapping[str, object] | None = None) -> DataFrame:
    conditions = {"r_userId": 1, "r_setNumber": 1} if conditions is None else conditions
    return fetch(_t(spark, tables_dir, "records"), list(columns), conditions)


WORKOUT_TABLES = ["body_parts", "exercises", "gym_users", "records"]


def run_records_constraint_check(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Report rule violations, write them to a quarantine table and write the clean records."""
    tables = {n: _t(spark, tables_dir, n) for n in WORKOUT_TABLES}
    violations = check_constraints(tables)
    write_parquet(violations, os.path.join(out_dir, "quarantine"))
    quarantine = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    write_parquet(clean_remainder(tables["records"], quarantine, "records", "r_logId"),
                  os.path.join(out_dir, "records_clean"))
    return quarantine


def records_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_records_constraint_check(spark, tables_dir, scratch_path(spark, "records_check"))


def current_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.current_sets(_t(spark, tables_dir, "set_events"))


def rest_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rest_intervals(_t(spark, tables_dir, "set_events"))


def exercise_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.exercise_summary(_t(spark, tables_dir, "set_events"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.session_summary(_t(spark, tables_dir, "set_events")).drop("finish_ts")


def user_training_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.user_training_totals(W.session_summary(_t(spark, tables_dir, "set_events")))


# Write-back of finished sets --------------------------------------------------------------

# A non-negative decimal with at most two decimals.
WEIGHT_PATTERN = r"^([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def finished_set_candidates(events: DataFrame, exercises: DataFrame) -> DataFrame:
    """Done sets of finished sessions with their parsed values and an ``ok`` flag."""
    sets = W.current_sets(events).where(F.col("done"))
    bounds = W.session_bounds(events).where(F.col("finish_ts").isNotNull()).select("session_id", "finish_ts")
    s = sets.join(bounds, "session_id")
    ex = exercises.select(F.col("e_itemName").alias("exercise"), "e_exerciseId")
    s = s.join(ex, "exercise", "left")
    w, r = strip_ws(F.col("weight")), strip_ws(F.col("reps"))
    weight = F.when(w.rlike(WEIGHT_PATTERN) & (w.try_cast("decimal(38,2)") <= 999.99), w.try_cast("decimal(5,2)"))
    reps = F.when(r.rlike(INTEGER_PATTERN) & ~r.startswith("-"), r.try_cast("int"))
    return s.withColumn("_weight", weight).withColumn("_reps", reps).withColumn(
        "ok", F.col("e_exerciseId").isNotNull() & F.col("_weight").isNotNull() & F.col("_reps").isNotNull())


def run_finished_sets_to_records(spark: SparkSession, tables_dir: str, lake_dir: str) -> DataFrame:
    """Append done sets of finished sessions to the lake's records table, once only.

    The lake copy of ``records`` starts as the source table. A ledger of appended
    (session_id, set_id) makes reruns append nothing twice; sets whose values do not parse
    or whose exercise is unknown go to a quarantine table. New ids continue from the largest
    id in the table, numbered in (session_id, exercise, set_number) order by ``positions``,
    which never sends all new rows to one task. Returns the rows appended by this run.
    """
    records_dir = os.path.join(lake_dir, "records")
    ledger_dir = os.path.join(lake_dir, "records_ledger")
    quarantine_dir = os.path.join(lake_dir, "records_quarantine")
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(lake_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(records_dir)):
        write_parquet(_t(spark, tables_dir, "records"), records_dir)
    has_ledger = fs.exists(jvm.org.apache.hadoop.fs.Path(ledger_dir))

    cand = finished_set_candidates(_t(spark, tables_dir, "set_events"), _t(spark, tables_dir, "exercises"))
    if has_ledger:
        cand = cand.join(spark.read.parquet(ledger_dir).select("session_id", "set_id"),
                         ["session_id", "set_id"], "left_anti")
    cand = durable(cand)

    # One scalar: the largest id given out so far.
    given = spark.read.parquet(records_dir).select("r_logId")
    if has_ledger:
        given = given.unionAll(spark.read.parquet(ledger_dir).select("r_logId"))
    base = given.agg(F.coalesce(F.max("r_logId"), F.lit(0))).first()[0]
    good = positions(cand.where(F.col("ok")),
                     [F.col("session_id"), F.col("exercise"), F.col("set_number"), F.col("set_id")], "_k")
    judged = good.unionByName(cand.where(~F.col("ok")).withColumn("_k", F.lit(None).cast("bigint")),
                              allowMissingColumns=True).select(
        (F.lit(base) + F.col("_k")).cast("bigint").alias("r_logId"),
        F.col("user_id").cast("bigint").alias("r_userId"),
        F.col("e_exerciseId").cast("int").alias("r_exerciseId"),
        utc_date(F.col("finish_ts")).alias("r_logDate"),
        F.col("set_number").cast("int").alias("r_setNumber"),
        F.col("_weight").cast("decimal(5,2)").alias("r_weight"),
        F.col("_reps").cast("int").alias("r_reps"),
        "session_id", "set_id", "exercise", "weight", "reps")
    judged.write.mode("append").parquet(ledger_dir)

    # The ledger is written first. Whatever it has and the two tables lack is appended, also
    # what a run left behind that stopped in between.
    ledger = spark.read.parquet(ledger_dir)
    records_cols = ["r_logId", "r_userId", "r_exerciseId", "r_logDate", "r_setNumber", "r_weight", "r_reps"]
    new = durable(ledger.where("r_logId is not null").select(*records_cols).join(
        spark.read.parquet(records_dir).select("r_logId"), "r_logId", "left_anti"))
    new.write.mode("append").parquet(records_dir)
    bad = ledger.where("r_logId is null").select("session_id", "set_id", F.col("r_userId").alias("user_id"),
                                                 "exercise", "weight", "reps")
    if fs.exists(jvm.org.apache.hadoop.fs.Path(quarantine_dir)):
        bad = bad.join(spark.read.parquet(quarantine_dir).select("session_id", "set_id"),
                       ["session_id", "set_id"], "left_anti")
    durable(bad).write.mode("append").parquet(quarantine_dir)
    LOG.info("appended %d records", new.count())
    return new


def finished_sets_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_finished_sets_to_records(spark, tables_dir, scratch_path(spark, "workout_lake"))
