"""Survival predictions for passengers who arrive after training.

Training saves the fitted model and every statistic that the features need. Scoring reads only these
files, so it never trains again, and a passenger's prediction does not depend on who else arrives.
"""

from __future__ import annotations

import json
import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators import features as FE
from bramble.operators import models as M
from bramble.session import durable
from bramble.sources.files import write_parquet
from bramble.streaming.common import file_stream, folder_exists, run_to_end


def save_scorer(passengers: DataFrame, folder: str, C: float = 0.1) -> None:
    """Fit a logistic regression on the training passengers and write it to ``folder`` with its statistics."""
    spark = passengers.sparkSession
    table, statistics = FE.fit_features(passengers)
    train = durable(table.where(F.col("split") == "train"))
    M.fit_logistic(train, FE.FEATURES, C=C).save(spark, os.path.join(folder, "model"))
    write_parquet(spark.createDataFrame([(json.dumps(statistics),)], "statistics string"), os.path.join(folder, "statistics"))


def score_arrivals(spark: SparkSession, source: str, ticket_holders: DataFrame, scorer: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Predict for all passengers under ``source`` as their files arrive, with the scorer saved in ``scorer``.

    The size of a ticket group is counted over ``ticket_holders``. Run again with the same ``out_dir``,
    the job goes on with the files that are new; passengers who have a prediction keep it. Returns
    PassengerId, probability and prediction (1 above a probability of 0.5, else 0).
    """
    model = M.Fitted(LogisticRegressionModel.load(os.path.join(scorer, "model")), FE.FEATURES, "logistic")
    statistics = json.loads(spark.read.parquet(os.path.join(scorer, "statistics")).first()[0])
    holders = durable(FE.distinct_by_key(ticket_holders.select("PassengerId", "Ticket"), "PassengerId"))
    predictions = os.path.join(out_dir, "predictions")
    schema = "PassengerId long, probability double, prediction int"

    def score(arrived: DataFrame, batch: int) -> None:
        new = FE.distinct_by_key(arrived, "PassengerId").withColumn("Survived", F.lit(None).cast("int"))
        if folder_exists(spark, predictions):
            before = spark.read.schema(f"{schema}, batch long").parquet(predictions).where(F.col("batch") != batch)
            new = new.join(before, "PassengerId", "left_anti")
        encoded = FE.encode_passengers(new, statistics["port"], holders)
        scored = model.predict(FE.apply_statistics(encoded, statistics))
        write_parquet(scored.select(F.col("PassengerId").cast("long"), "probability", "prediction"),
                      os.path.join(predictions, f"batch={batch}"))

    run_to_end(file_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(score)
               .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return spark.read.schema(schema).parquet(predictions).drop("batch")
