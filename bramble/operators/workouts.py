"""Workout operators: exercise catalog, personal bests, plan edits and the live-set event log.

The event log (``set_events``) holds one row per screen action: start, add, edit, toggle,
delete and finish, ordered by ``seq`` within a session. Replaying it per set with
conditional aggregates (``max_by``, ``count_if``, ``bool_or``) gives each set's final state
without collecting any session: the aggregation combines map-side, and windows only run
per session (one workout) or per set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.numbers import INTEGER_PATTERN
from bramble.functions.text import strip_ws
from bramble.functions.timefmt import duration_label, whole_seconds_between
from bramble.operators.ordering import small_positions

# Actions of the live workout screen.
ACTIONS = ["start", "add", "edit", "toggle", "delete", "finish"]
SET_ACTIONS = ["add", "edit", "toggle", "delete"]

# Length of the rest timer started by marking a set done, in seconds.
REST_SECONDS = 120


# Catalog -------------------------------------------------------------------------------

def exercise_catalog(exercises: DataFrame, body_parts: DataFrame) -> DataFrame:
    """Exercises with their body part, numbered by body-part id, then name, then id.

    The catalog is a dimension table (tens of rows); Spark broadcasts ``body_parts`` when its
    measured size is under the broadcast threshold.
    """
    j = exercises.join(body_parts, exercises.e_bId == body_parts.b_bId, "inner")
    j = j.select("e_exerciseId", "e_itemName", F.col("b_name").alias("body_part"), "b_bId")
    out = small_positions(j, [F.col("b_bId"), F.col("e_itemName"), F.col("e_exerciseId")])
    return out.select(F.col("position").cast("int"), "e_exerciseId", "e_itemName", "body_part")


def exercises_by_body_part(catalog: DataFrame) -> DataFrame:
    """Body part -> exercise names in catalog order, as the workout menu loads them."""
    agg = catalog.groupBy("body_part").agg(
        F.array_sort(F.collect_list(F.struct("position", "e_itemName"))).alias("_l"))
    return agg.select("body_part", F.transform("_l", lambda s: s["e_itemName"]).alias("exercise_names"),
                      F.size("_l").cast("int").alias("n_exercises"))


def items_in_categories(catalog: DataFrame, selected: Sequence[str]) -> DataFrame:
    """Catalog rows whose body part is selected (exact); no selection gives no rows."""
    if not selected:
        return catalog.where(F.lit(False))
    return catalog.where(F.col("body_part").isin(*sorted(set(selected))))


def personal_bests(records: DataFrame, exercises: DataFrame, user_id: int | None = None) -> DataFrame:
    """Heaviest logged weight per (user, exercise name), numbered heaviest first per user.

    ``max`` combines map-side, so a heavy user costs one partial row per exercise per task;
    the per-user window then sees at most one row per exercise.
    """
    r = records if user_id is None else records.where(F.col("r_userId") == user_id)
    j = r.join(exercises, r.r_exerciseId == exercises.e_exerciseId, "inner")
    best = j.groupBy(F.col("r_userId").alias("user_id"), F.col("e_itemName").alias("exercise_name")) \
        .agg(F.max("r_weight").alias("max_weight"))
    w = Window.partitionBy("user_id").orderBy(F.col("max_weight").desc(), F.col("exercise_name").asc())
    return best.withColumn("position", F.row_number().over(w).cast("int"))


def log_book(records: DataFrame, exercises: DataFrame) -> DataFrame:
    """Per user, exercise and day the sets, reps, heaviest weight and volume, and whether the day set a record.

    A record exceeds the best of all earlier days; an equal weight is none. Sets are added up per day
    before the window, which then sees one row per day a user trained an exercise.
    """
    j = records.join(exercises, records.r_exerciseId == exercises.e_exerciseId)
    days = j.groupBy(F.col("r_userId").alias("user_id"), F.col("e_itemName").alias("exercise_name"),
                     F.col("r_logDate").alias("log_date")).agg(
        F.count(F.lit(1)).alias("sets"), F.sum("r_reps").alias("reps"), F.max("r_weight").alias("max_weight"),
        F.sum(F.col("r_weight") * F.col("r_reps")).cast("decimal(26,2)").alias("volume"))
    earlier = Window.partitionBy("user_id", "exercise_name").orderBy("log_date")
    best = F.max("max_weight").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("previous_date", F.lag("log_date").over(earlier)).withColumn("best_before", best) \
        .withColumn("is_record", F.coalesce(F.col("max_weight") > F.col("best_before"), F.lit(True)))


def training_balance(records: DataFrame, exercises: DataFrame, body_parts: DataFrame) -> DataFrame:
    """Per user, month of training and body part: sets, volume, the part's share of the month's volume
    and for how many months the part has been idle.

    Every month lists all body parts, untrained ones with zeroes. idle_months is 0 for a part trained
    in that month and NULL for one never trained before. Sets are added up per month before the windows.
    """
    sets = records.join(exercises, records.r_exerciseId == exercises.e_exerciseId) \
        .join(body_parts, exercises.e_bId == body_parts.b_bId) \
        .groupBy(F.col("r_userId").alias("user_id"), F.trunc("r_logDate", "month").alias("month"),
                 F.col("b_bId").alias("body_part_id")).agg(
            F.count(F.lit(1)).alias("sets"),
            F.sum(F.col("r_weight") * F.col("r_reps")).cast("decimal(26,2)").alias("volume"))
    parts = body_parts.select(F.col("b_bId").alias("body_part_id"), F.col("b_name").alias("body_part"))
    # the result holds every body part for every month, so this makes no row that is not returned
    all_parts = sets.select("user_id", "month").distinct().crossJoin(parts)
    month = Window.partitionBy("user_id", "month")
    history = Window.partitionBy("user_id", "body_part_id").orderBy("month")
    trained = F.max(F.when(F.col("sets") > 0, F.col("month"))).over(history)
    total = F.sum("volume").over(month).cast("double")
    return all_parts.join(sets, ["user_id", "month", "body_part_id"], "left") \
        .fillna({"sets": 0}).withColumn("volume", F.coalesce("volume", F.lit(0).cast("decimal(26,2)"))) \
        .select("user_id", "month", "body_part_id", "body_part", "sets", "volume",
                F.try_divide(100 * F.col("volume").cast("double"), total).alias("share"),
                F.months_between("month", trained).cast("int").alias("idle_months"))


# Plans ---------------------------------------------------------------------------------

def add_to_plans(plans: DataFrame, additions: DataFrame) -> DataFrame:
    """Distinct union per user keeping first-added order.

    Both inputs are (user_id, exercise, seq); the output numbers each plan 1..n by the first
    seq at which an exercise was added.
    """
    both = plans.select("user_id", "exercise", "seq").unionByName(additions.select("user_id", "exercise", "seq"))
    first = both.groupBy("user_id", "exercise").agg(F.min("seq").alias("seq"))
    w = Window.partitionBy("user_id").orderBy("seq", "exercise")
    return first.withColumn("position", F.row_number().over(w).cast("int"))


def remove_from_plans(plans: DataFrame, removals: DataFrame) -> DataFrame:
    """Plan entries minus the removed (user_id, exercise) pairs, renumbered in their order."""
    kept = plans.join(removals.select("user_id", "exercise").distinct(), ["user_id", "exercise"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("seq", "exercise")
    return kept.withColumn("position", F.row_number().over(w).cast("int"))


# Event log -----------------------------------------------------------------------------

def distinct_events(events: DataFrame) -> DataFrame:
    """One event per (session_id, seq): delivery repeats are identical copies.

    Partitioning by ``session_id`` first lets the dedupe and every later per-session or
    per-set aggregation and window reuse that one shuffle.
    """
    return events.repartition("session_id").dropDuplicates(["session_id", "seq"])


def current_sets(events: DataFrame) -> DataFrame:
    """Final state of every added, undeleted set after all edits and toggles.

    Per set: exercise from its add event, weight and reps from its latest add or edit (by
    seq), done when toggled an odd number of times; set_number ranks the session's surviving
    sets of one exercise by the seq of their add.
    """
    ev = distinct_events(events)
    session_user = ev.groupBy("session_id").agg(F.min_by("user_id", "seq").alias("user_id"))
    is_add = F.col("action") == "add"
    is_value = F.col("action").isin("add", "edit")
    per_set = ev.where(F.col("set_id").isNotNull()).groupBy("session_id", "set_id").agg(
        F.min(F.when(is_add, F.col("seq"))).alias("add_seq"),
        F.min_by(F.when(is_add, F.col("exercise")), F.when(is_add, F.col("seq"))).alias("exercise"),
        F.max_by(F.when(is_value, F.struct("weight", "reps")), F.when(is_value, F.col("seq"))).alias("_v"),
        F.count_if(F.col("action") == "toggle").alias("_toggles"),
        F.bool_or(F.col("action") == "delete").alias("_deleted"))
    alive = per_set.where(F.col("add_seq").isNotNull() & ~F.col("_deleted"))
    w = Window.partitionBy("session_id", "exercise").orderBy("add_seq", "set_id")
    numbered = alive.withColumn("set_number", F.row_number().over(w).cast("int"))
    return numbered.join(session_user, "session_id").select(
        "session_id", "set_id", "user_id", "exercise", "set_number",
        F.col("_v.weight").alias("weight"), F.col("_v.reps").alias("reps"),
        (F.col("_toggles") % 2 == 1).alias("done"))


def session_bounds(events: DataFrame) -> DataFrame:
    """Per session: earliest start ts, earliest and latest finish ts and finish seq."""
    ev = distinct_events(events)
    return ev.groupBy("session_id").agg(
        F.min(F.when(F.col("action") == "start", F.col("ts"))).alias("start_ts"),
        F.max(F.when(F.col("action") == "finish", F.col("ts"))).alias("finish_ts"),
        F.min(F.when(F.col("action") == "finish", F.col("seq"))).alias("finish_seq"),
        F.min_by("user_id", "seq").alias("user_id"))


def parse_set_values(weight: Column, reps: Column) -> tuple[Column, Column]:
    """Whole-number weight and reps of a set: empty (or absent) text is 0; otherwise the
    stripped text must be an optional sign and digits, else both values of the set are 0."""
    def one(c: Column) -> tuple[Column, Column]:
        empty = c.isNull() | (c == "")
        s = strip_ws(c)
        v = F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
        return F.when(empty, F.lit(0).cast("bigint")).otherwise(v), empty | v.isNotNull()
    w, w_ok = one(weight)
    r, r_ok = one(reps)
    ok = w_ok & r_ok
    return F.when(ok, w).otherwise(F.lit(0).cast("bigint")), F.when(ok, r).otherwise(F.lit(0).cast("bigint"))


def exercise_summary(events: DataFrame) -> DataFrame:
    """Per finished session and exercise: done sets, heaviest weight (at least 0), volume."""
    sets = current_sets(events).where(F.col("done"))
    finished = session_bounds(events).where(F.col("finish_ts").isNotNull()).select("session_id")
    s = sets.join(finished, "session_id", "left_semi")
    w, r = parse_set_values(F.col("weight"), F.col("reps"))
    s = s.withColumn("_w", w).withColumn("_r", r)
    return s.groupBy("session_id", "exercise").agg(
        F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("sets"),
        F.greatest(F.max("_w"), F.lit(0)).cast("bigint").alias("max_weight"),
        F.sum(F.col("_w") * F.col("_r")).cast("bigint").alias("volume")) \
        .select("session_id", "user_id", "exercise", "sets", "max_weight", "volume")


def rest_intervals(events: DataFrame, rest_seconds: int = REST_SECONDS) -> DataFrame:
    """Rest-timer seconds per session.

    A done-mark is a toggle that leaves its set's toggle count odd, before the session's
    finish. Each runs until the next done-mark or the finish, at most ``rest_seconds``.
    """
    ev = distinct_events(events)
    finish = ev.where(F.col("action") == "finish").groupBy("session_id").agg(
        F.min("seq").alias("finish_seq"), F.min_by("ts", "seq").alias("finish_ts"))
    toggles = ev.where(F.col("action") == "toggle")
    running = F.count(F.lit(1)).over(Window.partitionBy("session_id", "set_id").orderBy("seq")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marks = toggles.withColumn("_n", running).where(F.col("_n") % 2 == 1).join(finish, "session_id", "left") \
        .where(F.col("finish_seq").isNull() | (F.col("seq") < F.col("finish_seq")))
    nxt = F.lead("ts").over(Window.partitionBy("session_id").orderBy("seq"))
    marks = marks.withColumn("_end", F.coalesce(nxt, F.col("finish_ts")))
    # Whole microseconds, so the summed rest is exact before the final floor.
    cap = F.lit(rest_seconds * 1_000_000).cast("bigint")
    gap = F.unix_micros(F.col("_end")) - F.unix_micros(F.col("ts"))
    rest = F.when(F.col("_end").isNull(), cap).otherwise(F.greatest(F.lit(0).cast("bigint"), F.least(cap, gap)))
    return marks.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_marks"),
        F.floor(F.sum(rest) / F.lit(1_000_000)).cast("bigint").alias("rest_sec"))


def session_summary(events: DataFrame, rest_seconds: int = REST_SECONDS) -> DataFrame:
    """Per finished session with a start and a done set: volume, duration, rest, active time
    and their 'Xm Ys' / 'Xh Ym Zs' labels."""
    ex = exercise_summary(events).groupBy("session_id").agg(F.sum("volume").alias("volume"))
    b = session_bounds(events).where(F.col("start_ts").isNotNull() & F.col("finish_ts").isNotNull())
    rest = rest_intervals(events, rest_seconds).select("session_id", "rest_sec")
    s = b.join(ex, "session_id").join(rest, "session_id", "left")
    s = s.withColumn("duration_sec", whole_seconds_between(F.col("start_ts"), F.col("finish_ts"))) \
        .withColumn("rest_sec", F.coalesce("rest_sec", F.lit(0)).cast("bigint"))
    s = s.withColumn("active_sec", F.greatest(F.lit(0), F.col("duration_sec") - F.col("rest_sec")).cast("bigint"))
    return s.select("session_id", "user_id", F.col("volume").cast("bigint"), "duration_sec", "rest_sec",
                    "active_sec", duration_label(F.col("duration_sec")).alias("duration_label"),
                    duration_label(F.col("rest_sec")).alias("rest_label"),
                    duration_label(F.col("active_sec")).alias("active_label"), "finish_ts")


def user_training_totals(summary: DataFrame) -> DataFrame:
    """Lifetime totals per user over finished sessions."""
    return summary.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("volume").cast("bigint").alias("total_volume"),
        F.sum("duration_sec").cast("bigint").alias("total_duration_sec"),
        F.sum("rest_sec").cast("bigint").alias("total_rest_sec"),
        F.sum("active_sec").cast("bigint").alias("total_active_sec"),
        F.min("finish_ts").alias("first_finish"), F.max("finish_ts").alias("last_finish"))
