"""Model evaluation jobs over the stored ``model_predictions`` table.

Tabular models are scored on split 'test', image models on 'clean' and five corrupted
splits; these jobs compare models and validate the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.operators import evaluation as ev
from bramble.sources.tables import read_table


def _pred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_pred(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(_pred(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.compare_models(_pred(spark, tables_dir))


def accuracy_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.accuracy_by_split(_pred(spark, tables_dir))


def predictions_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.predictions_quality_check(_pred(spark, tables_dir))


def paired_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.paired_comparison(_pred(spark, tables_dir))


_DISTINCT = "SELECT DISTINCT model, split, row_id, label, prediction FROM model_predictions"

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_DISTINCT}), k AS (SELECT * FROM p WHERE prediction IS NOT NULL),
classes AS (SELECT DISTINCT model, split, c FROM (SELECT model, split, label AS c FROM k
            UNION ALL SELECT model, split, prediction FROM k)),
counts AS (SELECT model, split, label AS actual, prediction AS predicted, count(*) AS n FROM k GROUP BY ALL)
SELECT a.model, a.split, a.c AS actual, b.c AS predicted, coalesce(counts.n, 0)::BIGINT AS count
FROM classes a JOIN classes b ON a.model = b.model AND a.split = b.split
LEFT JOIN counts ON counts.model = a.model AND counts.split = a.split AND counts.actual = a.c AND counts.predicted = b.c
"""

_CLASS_METRICS = f"""
p AS ({_DISTINCT}),
lab AS (SELECT model, split, label AS class, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS correct
        FROM p GROUP BY ALL),
pr AS (SELECT model, split, prediction AS class, count(*) AS predicted FROM p WHERE prediction IS NOT NULL GROUP BY ALL),
m0 AS (SELECT lab.*, coalesce(pr.predicted, 0) AS predicted FROM lab LEFT JOIN pr USING (model, split, class)),
m1 AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE correct::DOUBLE / predicted END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE correct::DOUBLE / support END AS recall FROM m0),
m AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m1)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_CLASS_METRICS},
g AS (SELECT model, split, sum(support) AS n, sum(correct) AS correct, avg(precision) AS mp, avg(recall) AS mr,
             avg(f1) AS mf, sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf
      FROM m GROUP BY ALL)
SELECT model, split, 'class' AS row_type, class::INTEGER AS class, precision, recall, f1, support::BIGINT AS support FROM m
UNION ALL SELECT model, split, 'macro avg', NULL, mp, mr, mf, n::BIGINT FROM g
UNION ALL SELECT model, split, 'weighted avg', NULL, wp / n, wr / n, wf / n, n::BIGINT FROM g
UNION ALL SELECT model, split, 'accuracy', NULL, correct / n, correct / n, correct / n, n::BIGINT FROM g
"""

COMPARE_MODELS_SQL = f"""
WITH {_CLASS_METRICS.replace("p AS (" + _DISTINCT + ")", "p AS (" + _DISTINCT + " WHERE split IN ('test', 'clean'))")},
g AS (SELECT model, split, sum(support)::BIGINT AS n, sum(correct)::DOUBLE / sum(support) AS accuracy,
             sum(f1 * support) / sum(support) AS f1_weighted FROM m GROUP BY ALL)
SELECT model, split, n, accuracy, f1_weighted,
       CAST(row_number() OVER (ORDER BY accuracy DESC, model, split) AS INTEGER) AS rank
FROM g
"""

ACCURACY_BY_SPLIT_SQL = f"""
WITH p AS ({_DISTINCT}),
a AS (SELECT model, split, count(*) AS n, (count(*) FILTER (WHERE prediction = label))::BIGINT AS correct,
             (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS accuracy FROM p GROUP BY ALL)
SELECT a.model, a.split, a.n, a.correct, a.accuracy, r.accuracy - a.accuracy AS drop
FROM a LEFT JOIN a r ON r.model = a.model AND r.split = 'clean'
"""

PREDICTIONS_QUALITY_CHECK_SQL = """
WITH k AS (
  SELECT model, split, row_id, count(*) AS copies, count(DISTINCT (label, prediction)) AS variants,
         max(CASE WHEN prediction IS NULL THEN 1 ELSE 0 END) AS null_pred, min(label) AS mn, max(label) AS mx
  FROM model_predictions GROUP BY ALL
),
g AS (SELECT model, split, sum(copies) AS rows, count(*) AS distinct_rows, count_if(variants > 1) AS conflicts,
             sum(null_pred) AS null_predictions, min(mn) AS min_label, max(mx) AS max_label FROM k GROUP BY ALL),
s AS (SELECT split, count(DISTINCT row_id) AS ids FROM k GROUP BY ALL)
SELECT model, g.split, rows::BIGINT AS rows, distinct_rows::BIGINT AS distinct_rows,
       (rows - distinct_rows)::BIGINT AS repeated_rows, conflicts::BIGINT AS conflicts,
       null_predictions::BIGINT AS null_predictions, min_label::INTEGER AS min_label, max_label::INTEGER AS max_label,
       (s.ids - distinct_rows)::BIGINT AS row_ids_missing
FROM g JOIN s USING (split)
"""

PAIRED_MODEL_COMPARISON_SQL = f"""
WITH p AS (SELECT *, coalesce(prediction = label, false) AS ok FROM ({_DISTINCT}))
SELECT a.split, a.model AS model_a, b.model AS model_b, count(*) AS n, count_if(a.ok AND b.ok)::BIGINT AS both_right,
       count_if(a.ok AND NOT b.ok)::BIGINT AS only_a_right, count_if(b.ok AND NOT a.ok)::BIGINT AS only_b_right,
       count_if(NOT a.ok AND NOT b.ok)::BIGINT AS both_wrong,
       count_if(a.prediction = b.prediction)::BIGINT AS same_prediction,
       (count_if(a.ok AND NOT b.ok) - count_if(b.ok AND NOT a.ok))::DOUBLE / count(*) AS accuracy_gap
FROM p a JOIN p b ON a.split = b.split AND a.row_id = b.row_id AND a.model < b.model GROUP BY ALL
"""
