import pytest


def test_scoring_goes_on_after_a_stop_and_scores_nobody_twice(spark, sf0001, tmp_path):
    from bramble.plans.passenger_scoring import save_scorer, score_arrivals
    passengers = spark.read.parquet(f"{sf0001}/passengers.parquet")
    scorer, feed = str(tmp_path / "scorer"), str(tmp_path / "feed")
    save_scorer(passengers, scorer)
    new = passengers.drop("Survived")

    def arrive(rows, out="out"):
        rows.coalesce(1).write.mode("append").parquet(feed)
        return sorted(map(tuple, score_arrivals(spark, feed, passengers, scorer, str(tmp_path / out)).collect()))

    first = arrive(new.where("PassengerId % 3 = 0"))
    both = arrive(new.where("PassengerId % 3 < 2"))
    assert len(first) == new.where("PassengerId % 3 = 0").count()
    assert len(both) == new.where("PassengerId % 3 < 2").count() and set(first) < set(both)
    # all at once, by a job of its own
    assert arrive(new.limit(0), "other") == both
