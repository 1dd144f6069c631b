"""Rates, shares, compositions and box statistics over survey-style tables.

A rate is ``100 * rows equal to 'Yes' / all rows``: missing answers stay in the denominator,
so rates use ``count_if(...) / count(*)``. Every aggregation here is a single ``groupBy`` or
``rollup``; Spark combines map-side, so a key holding a third of the rows only costs one
partial aggregate per task. Windows run on aggregated rows only (one row per group).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.text import MISSING_LABEL, col_of, label_missing


def yes_count(c: str | Column, value: str = "Yes") -> Column:
    return F.count_if(col_of(c) == value)


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as DOUBLE; NULL when ``whole`` is 0."""
    return F.try_divide(F.lit(100.0) * part, whole)


def rate(c: str | Column, value: str = "Yes") -> Column:
    return pct(yes_count(c, value), F.count(F.lit(1)))


def kpis(df: DataFrame, rates: Mapping[str, str]) -> DataFrame:
    """One row: ``n`` and each named rate; rates are NULL on empty input or an absent column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, column in rates.items():
        if column in df.columns:
            aggs.append(rate(column).alias(name))
        else:
            aggs.append(F.lit(None).cast("double").alias(name))
    return df.agg(*aggs)


def rate_by_group(df: DataFrame, keys: Sequence[str], column: str,
                  count_name: str = "yes", rate_name: str = "rate") -> DataFrame:
    """Per group (NULL keys as '<missing>'): ``n``, yes count and rate."""
    g = df.groupBy(*[label_missing(k).alias(k) for k in keys])
    return g.agg(F.count(F.lit(1)).alias("n"), yes_count(column).alias(count_name)) \
        .withColumn(rate_name, pct(F.col(count_name), F.col("n")))


def multi_rate_by_group(df: DataFrame, key: str, rates: Mapping[str, str]) -> DataFrame:
    """Per group: ``n`` and several Yes rates in one pass."""
    aggs = [F.count(F.lit(1)).alias("n")] + [rate(c).alias(name) for name, c in rates.items()]
    return df.groupBy(label_missing(key).alias(key)).agg(*aggs)


def rate_matrix(df: DataFrame, key: str, metrics: Mapping[str, str],
                metric_col: str = "metric", value_col: str = "rate") -> DataFrame:
    """Long (key, metric label, rate): one aggregate pass, then ``unpivot``."""
    wide = multi_rate_by_group(df, key, {f"_m{i}": c for i, c in enumerate(metrics.values())})
    labels = list(metrics.keys())
    long = wide.unpivot([key], [f"_m{i}" for i in range(len(labels))], metric_col, value_col)
    label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(f"_m{i}"), F.lit(lab))])
    return long.select(key, F.element_at(label_map, F.col(metric_col)).alias(metric_col), value_col)


def adjusted_rates(df: DataFrame, dimensions: Sequence[str], strata: Sequence[str], column: str,
                   rate_name: str = "rate") -> DataFrame:
    """Yes rates per value of each dimension, as observed and as if every group had the same mix of strata.

    The adjusted rate averages a group's rate in each stratum with the stratum's share of all rows.
    Strata without a row of the group are left out; coverage is the share of all rows in the others.
    The rows are counted once for all dimensions, and only the counts are put together afterwards.
    """
    named = [label_missing(F.col(c).cast("string")).alias(c) for c in [*dimensions, *strata]]
    counts = df.select(*named, (F.col(column).eqNullSafe("Yes")).cast("int").alias("_yes")) \
        .unpivot([*strata, "_yes"], list(dimensions), "dimension", "value") \
        .groupBy("dimension", "value", *strata).agg(F.count(F.lit(1)).alias("n"), F.sum("_yes").alias("yes"))
    stratum = F.sum("n").over(Window.partitionBy("dimension", *strata))
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.withColumns({"_stratum": stratum, "_total": total}).groupBy("dimension", "value").agg(
        F.sum("n").alias("n"), pct(F.sum("yes"), F.sum("n")).alias(rate_name),
        pct(F.sum(F.col("_stratum") * F.col("yes") / F.col("n")), F.sum("_stratum")).alias("adjusted_rate"),
        (F.sum("_stratum") / F.first("_total")).alias("coverage"))


def category_shares(df: DataFrame, column: str, count_col: str = "count",
                    pct_col: str = "pct") -> DataFrame:
    """Count and percent of all rows per value (NULL as '<missing>')."""
    counts = df.groupBy(label_missing(column).alias(column)).agg(F.count(F.lit(1)).alias(count_col))
    return share_of_total(counts, count_col, pct_col)


def share_of_total(df: DataFrame, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """``value`` as a percent of its partition's sum; runs on already aggregated rows."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(out, pct(F.col(value), F.sum(value).over(w)))


def cross_counts(df: DataFrame, a: str, b: str, count_col: str = "count") -> DataFrame:
    """Count per observed (a, b) pair; no zero cells."""
    return df.groupBy(label_missing(a).alias(a), label_missing(b).alias(b)) \
        .agg(F.count(F.lit(1)).alias(count_col))


def yes_composition(df: DataFrame, key: str, metrics: Mapping[str, str]) -> DataFrame:
    """Each group's share of all Yes answers per metric (composition, not rate).

    Groups with no Yes on a metric are absent.
    """
    aggs = [yes_count(c).alias(f"_m{i}") for i, c in enumerate(metrics.values())]
    wide = df.groupBy(label_missing(key).alias(key)).agg(*aggs)
    labels = list(metrics.keys())
    long = wide.unpivot([key], [f"_m{i}" for i in range(len(labels))], "metric", "count")
    label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(f"_m{i}"), F.lit(lab))])
    long = long.where(F.col("count") > 0) \
        .select(key, F.element_at(label_map, F.col("metric")).alias("metric"), "count")
    return share_of_total(long, "count", "rate", by=["metric"])


def hierarchy_counts(df: DataFrame, levels: Sequence[str], count_col: str = "count") -> DataFrame:
    """Counts for the whole table and every prefix of ``levels`` (a rollup), with a depth column."""
    labelled = df.select(*[label_missing(c).alias(c) for c in levels])
    r = labelled.rollup(*levels).agg(F.count(F.lit(1)).alias(count_col), F.grouping_id().alias("_gid"))
    depth = F.lit(len(levels))
    for i in range(len(levels)):
        depth = depth - F.col("_gid").bitwiseAND(1 << i).cast("boolean").cast("int")
    return r.withColumn("level", depth.cast("int")).drop("_gid")


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: n, min, interpolated quartiles, max, Tukey whiskers and outlier count.

    Exact ``percentile`` keeps one counter per distinct value of the group, so memory follows
    the number of distinct values (ages), not rows. A second pass finds the whiskers against
    the per-group fences, joined back (one row per group).
    """
    base = df.where(F.col(value).isNotNull()).select(label_missing(key).alias(key),
                                                      F.col(value).cast("double").alias("_v"))
    q = base.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("min_v"), F.max("_v").alias("max_v"),
        F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(key, "n", "min_v", "max_v", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = q.select(key, "_lo", "_hi")
    w = base.join(fences, key).groupBy(key).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"))
    return q.join(w, key).select(key, "n", "min_v", "q1", "median", "q3", "max_v",
                                 "lower_whisker", "upper_whisker", "outliers")


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and approximate quartiles (a rank error of about n/accuracy).

    ``percentile_approx`` keeps a fixed-size sketch per group, so it scales to any group size.
    """
    base = df.where(F.col(value).isNotNull())
    qs = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    out = base.groupBy(label_missing(key).alias(key)).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def facet_values(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Distinct non-NULL (facet, value-as-text) pairs of several columns, in one pass."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in facets
    ])).alias("_fv")).select("_fv.facet", "_fv.value")
    return stacked.where(F.col("value").isNotNull()).distinct()


MISSING = MISSING_LABEL
