from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from bramble.operators.cleaning import RAW_SURVEY_COLUMNS
from bramble.operators.filters import deleted_filter, drop_invalid_rows, select_columns
from bramble.plans.survey import survey_export


def test_only_finite_numbers_are_valid(spark):
    values = ["1", " -2.5 ", "3e4", ".5", "NaN", "Infinity", "12d", "", "abc", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r["v"] for r in drop_invalid_rows(df, ["v"]).collect()] == values[:4]
    numbers = spark.createDataFrame([(1.5,), (1e20,), (float("nan"),), (None,)], "v double")
    assert [r["v"] for r in drop_invalid_rows(numbers, ["v"]).collect()] == [1.5, 1e20]


def test_column_choice(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double")
    assert select_columns(df, ["c", "none", "a"]).columns == ["c", "a"]
    assert select_columns(df, drop=["a"]).columns == ["b", "c"]
    assert select_columns(df, numeric_only=True).columns == ["a", "c"]
    with pytest.raises(PySparkException):
        select_columns(df, ["none"], strict=True)


@pytest.mark.parametrize("mode,kept", [("NONE", [0]), ("SINCE_YESTERDAY", [0, 1]), ("SINCE_LAST_WEEK", [0, 1, 2]),
                                       ("ALL", [0, 1, 2, 3])])
def test_deletion_windows_are_in_utc(spark, mode, kept):
    now = datetime(2024, 5, 10, 12)
    ago = [None, timedelta(days=1), timedelta(days=7), timedelta(days=7, seconds=1)]
    rows = [(i, a if a is None else (now - a).replace(tzinfo=timezone.utc)) for i, a in enumerate(ago)]
    df = spark.createDataFrame(rows, "i int, deleted_at timestamp")
    assert sorted(r["i"] for r in df.where(deleted_filter(mode, now)).collect()) == kept


def test_survey_export_reads_one_file(spark, tmp_path):
    """The answers are made up for the test."""
    def line(**given):
        return ",".join(given.get(c, "") for c in RAW_SURVEY_COLUMNS)

    path = tmp_path / "export.csv"
    path.write_text("\n".join([",".join(RAW_SURVEY_COLUMNS), line(Age="37", Country=" France "),
                               line(Age="n/a", Country="Spain"), line(Age="41", Country="  ")]) + "\n")
    got = survey_export(spark, str(path), ["Country", "Age"], {"Country": "country"}, ["Age"])
    assert got.columns == ["country", "Age"]
    assert sorted(map(tuple, got.collect()), key=str) == [("France", "37"), (None, "41")]
    by_name = [",".join(reversed(text.split(","))) for text in (",".join(RAW_SURVEY_COLUMNS), line(Age="37", Country="Spain"))]
    path.write_text("\n".join(by_name) + "\n")
    assert survey_export(spark, str(path), ["Country", "Age"]).collect() == [("Spain", "37")]
    path.write_text("Age,Country\n37,France\n")
    with pytest.raises(Exception, match="missing required columns"):
        survey_export(spark, str(path)).collect()
