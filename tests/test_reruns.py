"""Jobs that write must leave the same tables when they run again or were stopped half-way."""

import os

import pytest
from bramble.plans import workouts
from bramble.session import scratch_path


def test_finished_sets_are_written_once(spark, sf0001):
    lake = scratch_path(spark, "lake")
    counts = lambda: [spark.read.parquet(os.path.join(lake, t)).count()
                      for t in ("records", "records_quarantine", "records_ledger")]
    first = workouts.run_finished_sets_to_records(spark, sf0001, lake)
    before = counts()
    assert first.count() > 0 and before[1] > 0
    assert workouts.run_finished_sets_to_records(spark, sf0001, lake).count() == 0
    assert counts() == before


def test_a_run_that_stopped_after_the_ledger_is_completed(spark, sf0001):
    whole, broken = scratch_path(spark, "lake"), scratch_path(spark, "lake")
    workouts.run_finished_sets_to_records(spark, sf0001, whole)
    read = lambda lake, t: spark.read.parquet(os.path.join(lake, t))
    read(whole, "records_ledger").write.parquet(os.path.join(broken, "records_ledger"))
    workouts.run_finished_sets_to_records(spark, sf0001, broken)
    for t in ("records", "records_quarantine"):
        assert sorted(map(str, read(broken, t).collect())) == sorted(map(str, read(whole, t).collect()))
