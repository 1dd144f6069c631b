"""Suggestions of new exercises from what users with similar training do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.session import durable


#: Pairs of exercises that fit into every executor, in about 50 MB.
PAIRS_EVERYWHERE = 1_000_000

#: Users of a task that scores their candidates.
USERS_AT_ONCE = 20_000


def count_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many users of a batch have both of two exercises. Memory grows with the exercises that the
    batch names, not with the users who share them."""
    for batch in batches:
        exercises, column = np.unique(np.concatenate(batch["trained"].to_numpy()), return_inverse=True)
        has = np.zeros((len(batch), len(exercises)), dtype=np.float32)
        has[np.repeat(np.arange(len(batch)), batch["trained"].map(len)), column] = 1
        together = has.T @ has
        a, b = np.nonzero(together)
        yield pd.DataFrame({"exercise": exercises[a], "other": exercises[b], "users": together[a, b].astype(np.int64)})


def suggest_items(records: DataFrame, exercises: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` exercises for every user that they have not trained yet, best first.

    Two exercises overlap by the users who trained both, as a share of those who trained either. A
    candidate's score is its mean overlap with all exercises of the user, rounded to nine decimals;
    ties go to the smaller id. How often an exercise was trained does not matter.
    """
    names = exercises.select(F.col("e_exerciseId").alias("exercise_id"), F.col("e_itemName").alias("exercise_name"))
    users = durable(records.join(exercises, records.r_exerciseId == exercises.e_exerciseId)
                    .groupBy(F.col("r_userId").alias("user_id")).agg(F.collect_set("r_exerciseId").alias("trained")))
    together = users.select("trained").mapInPandas(count_together, "exercise int, other int, users long") \
        .groupBy("exercise", "other").agg(F.sum("users").alias("both"))
    together = durable(together)
    alone = together.where(F.col("exercise") == F.col("other"))
    overlaps = together.where(F.col("exercise") != F.col("other")) \
        .join(alone.select("exercise", F.col("both").alias("n")), "exercise") \
        .join(alone.select("other", F.col("both").alias("m")), "other") \
        .select("exercise", "other", (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("overlap"))
    # one row per exercise with all that overlap with it, so a user's exercises meet whole lists
    lists = overlaps.groupBy("exercise").agg(F.collect_list(F.struct("other", "overlap")).alias("near"))
    # the users are many and stay where they are; left alone, the planner sends them all to the few tasks with lists
    lists = F.broadcast(lists) if together.count() <= PAIRS_EVERYWHERE else lists.hint("merge")
    # each user has a short row but many candidates, so tasks get a number of users and not of bytes
    tasks = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), users.count() // USERS_AT_ONCE + 1)
    scored = users.repartition(tasks, "user_id").select("user_id", "trained", F.explode("trained").alias("exercise")).join(lists, "exercise") \
        .select("user_id", "trained", F.inline("near")) \
        .where(~F.array_contains("trained", F.col("other"))) \
        .groupBy("user_id", F.col("other").alias("exercise_id")).agg(
            F.round(F.sum("overlap") / F.first(F.size("trained")), 9).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "exercise_id")
    return scored.where(F.col("score") > 0).withColumn("position", F.row_number().over(best)) \
        .where(F.col("position") <= k).join(names, "exercise_id") \
        .select("user_id", "position", "exercise_id", "exercise_name", "score")
