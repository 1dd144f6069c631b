"""Table profiles: schema and non-null counts, missing rates, frequent values, numeric
summaries and correlations. Each profile is one aggregate pass over the table (wide
``agg``), reshaped with ``unpivot`` on the single result row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.text import MISSING_LABEL
from bramble.operators.quantiles import exact_quantiles


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type, non-null count, row and column counts."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    long = one.unpivot(["_rows"], [f"_c{i}" for i in range(len(cols))], "_key", "non_null")
    meta = df.sparkSession.createDataFrame(
        [(f"_c{i}", c, i + 1, t) for i, (c, t) in enumerate(df.dtypes)],
        "_key string, column_name string, position int, data_type string")
    return long.join(F.broadcast(meta), "_key").select(
        "column_name", "position", "data_type", F.col("non_null").cast("bigint"),
        F.col("_rows").alias("n_rows"), F.lit(len(cols)).cast("int").alias("n_columns"))


def missing_rates(df: DataFrame, top: int = 20) -> DataFrame:
    """Percent NULL per column (half-to-even, 2 decimals), highest first, ties by position."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    long = one.unpivot(["_rows"], [f"_c{i}" for i in range(len(cols))], "_key", "_nulls")
    meta = df.sparkSession.createDataFrame([(f"_c{i}", c, i + 1) for i, c in enumerate(cols)],
                                           "_key string, column_name string, _ord int")
    r = long.join(F.broadcast(meta), "_key").withColumn(
        "_pct", F.try_divide(F.lit(100.0) * F.col("_nulls"), F.col("_rows")))
    w = Window.orderBy(F.col("_pct").desc_nulls_last(), F.col("_ord"))
    ranked = r.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= top)
    return ranked.select("position", "column_name", F.bround("_pct", 2).alias("missing_pct"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column, NULL counted as '<missing>'.

    Values are stacked into (column, value) pairs, counted with map-side combining, and the
    per-column ``row_number() <= k`` filter is planned as a WindowGroupLimit, which keeps only
    k rows per column in each task before the shuffle, so a column with millions of distinct
    values never lands whole in one task.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL)).alias("value"))
        for c in columns])).alias("_p")).select("_p.column_name", "_p.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "count")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample std (NULL below 2 values), min, interpolated
    quartiles and max, as DOUBLE. Empty columns give count 0 and NULL statistics.

    Columns are stacked into (column_name, value) pairs; moments come from one grouped
    aggregate and the quartiles from ``exact_quantiles``, which never holds a column's
    distinct values in one task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_p")).select("_p.column_name", "_p.value").where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c, *quartiles[c]) for c in columns],
                                            "column_name string, q0 double, q1 double, q2 double")
    out = names.join(moments, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    One pass computes the co-moments of all pairs (``regr_sxy`` and friends ignore rows where
    either side is NULL); NULL when fewer than 2 rows or a side is constant.
    """
    aggs = []
    pairs = [(a, b) for a in columns for b in columns]
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        den = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        corr = F.when((F.col(f"n{i}") >= 2) & (den > 0), F.col(f"sxy{i}") / den)
        corr = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
        if a == b:
            corr = F.when(corr.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr"),
                             F.col(f"n{i}").cast("bigint").alias("n_pairs")))
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def target_mean_by_category(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Mean target per level (as text) of each attribute; NULL levels dropped."""
    stacked = df.select(F.col(target).cast("double").alias("_t"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("_p")).select("_t", "_p.attribute", "_p.level")
    return stacked.where(F.col("level").isNotNull()).groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_t").alias("survival_rate"))
