import datetime as dt
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bramble.operators.workouts import personal_bests
from bramble.plans import workout_streams_sql as Q
from bramble.plans.workouts import run_finished_sets_to_records
from bramble.streaming import personal_bests as bests
from tests.oracle import assert_same, duck_rows, duckdb_over


def _land_in_parts(spark, folder, parts):
    """Write set_events as ``parts`` files in a new landing folder, in a shuffled arrival
    order so that late and repeated events fall into later files."""
    landing = tempfile.mkdtemp(prefix="bramble-landing-")
    ev = spark.read.parquet(os.path.join(folder, "set_events.parquet"))
    bucket = F.abs(F.xxhash64("session_id", "seq", "user_id", "ts")) % parts
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i}")
        ev.where(bucket == i).coalesce(1).write.parquet(path)
        files.append(path)
    return landing, files


def _copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_ingest_resumes_without_doubles(spark, sf0001):
    from bramble.streaming.ingest import ingest_events, landed_events
    _, files = _land_in_parts(spark, sf0001, 2)
    feed = tempfile.mkdtemp(prefix="bramble-feed-")
    out = tempfile.mkdtemp(prefix="bramble-out-")
    _copy_into(spark, files[0], feed)
    ingest_events(spark, feed, out)
    _copy_into(spark, files[1], feed)
    # the second file repeats the whole first one: a redelivery must not double anything
    _copy_into(spark, files[0], feed)
    events_path, quarantine_path = ingest_events(spark, feed, out, max_files_per_trigger=1)
    landed = landed_events(spark, events_path)
    assert_same(landed, Q.SET_EVENTS_INGEST_SQL, sf0001)
    quarantined = landed_events(spark, quarantine_path)
    con = duckdb_over(sf0001)
    _, distinct = duck_rows(con, "SELECT count(*) FROM (SELECT DISTINCT session_id, seq FROM set_events)")
    assert landed.count() + quarantined.count() == distinct[0][0]
    assert landed.select("session_id", "seq").distinct().count() == landed.count()
    assert any(n.startswith("event_date=") for n in os.listdir(events_path))


EVENT_SCHEMA = ("user_id long, session_id long, seq long, ts timestamp, action string, exercise string, "
                "set_id long, weight string, reps string")


def _deliver(spark, feed, *events):
    """Append one file of events (session, seq, action, exercise, set, weight) made up for the test."""
    start = dt.datetime(2024, 3, 1, 9)
    rows = [(1, session, seq, start + dt.timedelta(seconds=seq), action, exercise, set_id, weight, weight and "5")
            for session, seq, action, exercise, set_id, weight in events]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)


def test_more_events_give_more_tasks_and_not_larger_ones(spark):
    own = spark.newSession()
    before = int(own.conf.get("spark.sql.shuffle.partitions"))
    bests.keep_tasks_small(own, 10)
    assert int(own.conf.get("spark.sql.shuffle.partitions")) == before
    bests.keep_tasks_small(own, 1000 * bests.TASK_EVENTS)
    assert int(own.conf.get("spark.sql.shuffle.partitions")) == 1001
