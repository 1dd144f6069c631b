import pytest
from pyspark.sql import functions as F

from bramble.operators import suggestions as SU
from bramble.operators import workouts as W
from bramble.plans import workouts as P
from bramble.plans import workouts_sql as Q
from tests.oracle import assert_same

CASES = [
    (P.exercise_catalog, Q.EXERCISE_CATALOG_SQL),
    (P.exercises_by_body_part, Q.EXERCISES_BY_BODY_PART_SQL),
    (P.exercises_in_body_parts, Q.EXERCISES_IN_BODY_PARTS_SQL),
    (P.personal_bests, Q.PERSONAL_BESTS_SQL),
    (P.training_log_book, Q.TRAINING_LOG_BOOK_SQL),
    (P.training_balance, Q.TRAINING_BALANCE_SQL),
    (P.exercise_suggestions, Q.EXERCISE_SUGGESTIONS_SQL),
    (P.records_fetch, Q.RECORDS_FETCH_SQL),
    (P.current_sets, Q.CURRENT_SETS_SQL),
    (P.exercise_summary, Q.EXERCISE_SUMMARY_SQL),
    (P.rest_intervals, Q.REST_INTERVALS_SQL),
    (P.session_summary, Q.SESSION_SUMMARY_SQL),
    (P.user_training_totals, Q.USER_TRAINING_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d)


EV_SCHEMA = "user_id long, session_id long, seq long, ts timestamp, action string, exercise string, " \
            "set_id long, weight string, reps string"


def _events(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    out = [(1, 7, i + 1, t0 + dt.timedelta(seconds=s), a, e, sid, w, r) for i, (s, a, e, sid, w, r) in enumerate(rows)]
    return spark.createDataFrame(out, EV_SCHEMA)


def test_summary_of_decimal_and_junk_sets(spark):
    ev = _events(spark, [
        (0, "start", None, None, None, None),
        (10, "add", "Leg Press", 1, "100", ""), (20, "toggle", "Leg Press", 1, None, None),
        (30, "add", "Leg Press", 2, "x", "5"), (40, "toggle", "Leg Press", 2, None, None),
        (50, "add", "Leg Press", 3, "200", "5"),
        (60, "add", "Leg Press", 4, "170.5", "8"), (61, "toggle", "Leg Press", 4, None, None),
        (62, "toggle", "Leg Press", 4, None, None), (63, "toggle", "Leg Press", 4, None, None),
        (70, "add", "Leg Press", 5, "50", "2"), (71, "delete", "Leg Press", 5, None, None),
        (3700, "finish", None, None, None, None),
    ])
    r = W.exercise_summary(ev).collect()
    assert len(r) == 1
    assert (r[0]["sets"], r[0]["max_weight"], r[0]["volume"]) == (3, 100, 0)
    s = W.session_summary(ev).collect()[0]
    assert s["duration_sec"] == 3700 and s["duration_label"] == "1h 1m 40s"
    # Marks at 20, 40, 61 and 63 (62 makes set 4 even again): rests 20, 21, 2 and a capped 120.
    assert s["rest_sec"] == 20 + 21 + 2 + 120


def test_labels(spark):
    from bramble.functions.timefmt import duration_label
    df = spark.createDataFrame([(3600,), (600,), (3000,), (59,)], "s long")
    got = [r[0] for r in df.select(duration_label(F.col("s"))).collect()]
    assert got == ["1h 0m 0s", "10m 0s", "50m 0s", "0m 59s"]


def test_plans_add_and_remove(spark):
    plans = spark.createDataFrame([(1, "Squat", 1), (1, "Lunge", 2)], "user_id long, exercise string, seq long")
    adds = spark.createDataFrame([(1, "Lunge", 3), (1, "Plank", 4), (1, "Plank", 5)], "user_id long, exercise string, seq long")
    got = [(r.exercise, r.position) for r in W.add_to_plans(plans, adds).orderBy("position").collect()]
    assert got == [("Squat", 1), ("Lunge", 2), ("Plank", 3)]
    rem = spark.createDataFrame([(1, "Squat")], "user_id long, exercise string")
    got = [(r.exercise, r.position) for r in W.remove_from_plans(W.add_to_plans(plans, adds), rem)
           .orderBy("position").collect()]
    assert got == [("Lunge", 1), ("Plank", 2)]


def test_constraint_check_reports_and_cleans(spark, odd, tmp_path):
    v = P.run_records_constraint_check(spark, odd, str(tmp_path / "chk"))
    rules = {r["rule"] for r in v.collect()}
    assert "fk" in rules
    clean = spark.read.parquet(str(tmp_path / "chk" / "records_clean"))
    bad_ids = {r["row_id"] for r in v.where(F.col("table_name") == "records").collect()}
    assert all(str(r["r_logId"]) not in bad_ids for r in clean.collect())


def test_constraint_check_sf(spark, sf0001, tmp_path):
    from tests.oracle import duckdb_over
    v = P.run_records_constraint_check(spark, sf0001, str(tmp_path / "chk"))
    con = duckdb_over(sf0001)
    orphans = con.sql("SELECT count(*) FROM records r WHERE r_userId NOT IN (SELECT u_userId FROM gym_users) "
                      "OR r_exerciseId NOT IN (SELECT e_exerciseId FROM exercises)").fetchall()[0][0]
    fk = v.where((F.col("table_name") == "records") & (F.col("rule") == "fk")).select("row_id").distinct().count()
    assert fk == orphans


def test_finished_sets_append_once(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = P.run_finished_sets_to_records(spark, sf0001, lake)
    n = first.count()
    assert n > 0
    base = spark.read.parquet(f"{sf0001}/records.parquet").agg(F.max("r_logId")).first()[0]
    ids = sorted(r[0] for r in first.select("r_logId").collect())
    assert ids == list(range(base + 1, base + n + 1))
    again = P.run_finished_sets_to_records(spark, sf0001, lake)
    assert again.count() == 0
    assert spark.read.parquet(lake + "/records").count() == spark.read.parquet(f"{sf0001}/records.parquet").count() + n


def test_users_with_suggestions_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(SU, "USERS_AT_ONCE", 20)
    records = spark.range(1200).selectExpr("id % 400 as r_userId", "cast(id % 7 as int) as r_exerciseId")
    exercises = spark.range(7).selectExpr("cast(id as int) as e_exerciseId", "string(id) as e_itemName")
    tasks = SU.suggest_items(records, exercises).groupBy(F.spark_partition_id()).agg(F.count_distinct("user_id")).collect()
    assert len(tasks) > 8 and max(r[1] for r in tasks) < 60
