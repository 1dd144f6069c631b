import pytest
from pyspark.sql import functions as F

from bramble.plans import predictions as P
from tests.oracle import assert_same

CASES = [
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.classification_report, P.CLASSIFICATION_REPORT_SQL),
    (P.compare_models, P.COMPARE_MODELS_SQL),
    (P.accuracy_by_split, P.ACCURACY_BY_SPLIT_SQL),
    (P.predictions_quality_check, P.PREDICTIONS_QUALITY_CHECK_SQL),
    (P.paired_model_comparison, P.PAIRED_MODEL_COMPARISON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d)


def test_confusion_laws(spark, sf0001):
    cm = P.confusion_matrix(spark, sf0001)
    per = cm.groupBy("model", "split").agg(F.count(F.lit(1)).alias("cells"),
                                           F.countDistinct("actual").alias("k")).collect()
    assert all(r["cells"] == r["k"] * r["k"] for r in per)


def test_drop_is_zero_on_clean(spark, sf0001):
    rows = P.accuracy_by_split(spark, sf0001).where(F.col("split") == "clean").collect()
    assert rows and all(r["drop"] == 0 for r in rows)
