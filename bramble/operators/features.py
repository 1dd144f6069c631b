"""Feature engineering for the passenger classifier.

Derived columns are narrow expressions; group sizes come from a grouped count joined back
(adaptive skew-join handling splits a ticket shared by very many rows). Fitted statistics
(mode, median, mean and deviation) are computed on the rows the caller names as training
rows, each as one aggregate, and applied as literals so the transform stays a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.ordering import positions
from bramble.operators.quantiles import exact_quantiles
from bramble.session import durable

# Title groups: title -> group; every other title (or none) is 'Other'.
TITLE_GROUPS = {"Mr": "Mr", "Mrs": "Mrs", "Mme": "Mrs", "Miss": "Miss", "Mlle": "Miss", "Ms": "Miss"}

# Numeric encoding of Sex.
SEX_CODES = {"male": 1.0, "female": 0.0}

# The 13 model features, in order.
FEATURES = ["Sex", "Age", "family_size", "is_alone", "ticket_group_size", "fare_per_person", "cabin_score",
            "Embarked_C", "Embarked_Q", "Embarked_S", "Pclass_1", "Pclass_2", "Pclass_3"]
SCALED = ["Age", "family_size", "ticket_group_size", "fare_per_person", "cabin_score"]


def stable_hash(salt: str, key: Column) -> Column:
    """A portable 60-bit hash: the first 15 hex digits of md5('<salt>:<key>') as BIGINT."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))), 1, 15), 16, 10).cast("bigint")


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; among rows sharing a key the smallest (as a struct) is kept, so the
    choice is repeatable. Exact repeats collapse to one row."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(key, "_r.*")


def group_sizes(df: DataFrame, key: str, out: str, members: DataFrame | None = None) -> DataFrame:
    """Rows of ``members`` (``df`` itself unless given) that share ``key``, joined to every row of ``df``."""
    sizes = (df if members is None else members).groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(out))
    return df.join(sizes, df[key].eqNullSafe(sizes[key]), "left").drop(sizes[key])


def derived_features(df: DataFrame, ticket_holders: DataFrame | None = None) -> DataFrame:
    """Family, ticket-group, fare, name and cabin features of each passenger. Ticket groups are
    counted over ``ticket_holders``, or over ``df`` itself."""
    d = group_sizes(df, "Ticket", "ticket_group_size", ticket_holders)
    family = (F.col("SibSp") + F.col("Parch") + 1).cast("int")
    title_ok = F.col("Name").rlike(r"^.*?, [^.]*\.")
    title = F.when(title_ok, F.regexp_extract("Name", r"^.*?, ([^.]*)\.", 1))
    title_map = F.create_map(*[x for k, v in TITLE_GROUPS.items() for x in (F.lit(k), F.lit(v))])
    words = F.split(F.trim(F.regexp_replace("Name", r"\s+", " ")), " ")
    room = F.regexp_extract(F.coalesce("Cabin", F.lit("")), r"([0-9]+)", 1)
    return d.select(
        "PassengerId",
        family.alias("family_size"),
        F.when(family == 1, 1).otherwise(0).alias("is_alone"),
        "ticket_group_size",
        (F.col("Fare") / F.col("ticket_group_size")).alias("fare_per_person"),
        F.when(F.col("Fare") != 0, F.col("Age") / F.col("Fare")).alias("age_fare_ratio"),
        F.length("Name").cast("int").alias("name_length"),
        F.when(F.trim(F.col("Name")) == "", 0).otherwise(F.size(words)).cast("int").alias("name_word_count"),
        title.alias("title"),
        F.coalesce(F.try_element_at(title_map, title), F.lit("Other")).alias("title_group"),
        F.when(F.col("Cabin").isNull(), F.lit("Unknown")).otherwise(F.substring("Cabin", 1, 1)).alias("cabin_deck"),
        F.when(room != "", room.try_cast("int")).alias("cabin_room_number"),
    )


def mode_value(df: DataFrame, col: str):
    """Most frequent non-NULL value, the smallest on ties; None when all are NULL.

    A grouped count and an ordered limit of one, so no value list is built in memory.
    """
    rows = df.where(F.col(col).isNotNull()).groupBy(col).count() \
        .orderBy(F.col("count").desc(), F.col(col).asc()).limit(1).collect()
    return rows[0][0] if rows else None


def impute_mode(df: DataFrame, col: str, fit_on: DataFrame | None = None, flag: str | None = None) -> DataFrame:
    m = mode_value(fit_on if fit_on is not None else df, col)
    out = df
    if flag:
        out = out.withColumn(flag, F.col(col).isNull())
    if m is not None:
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(m)))
    return out


def median_value(df: DataFrame, col: str):
    """Exact median (mean of the two middle values for an even count); None when empty."""
    return exact_quantiles(df, [col], [0.5])[col][0]


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.25, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Repeatable stratified split: per class with n_c rows, exactly floor(f * n_c + 0.5) test rows.

    Rows are ranked within their class by a seeded hash of the key (ties by the key), so
    membership depends only on the key and the seed, not on partitioning or row order.
    Ranking uses distributed positions; class sizes are one small aggregate.
    """
    h = stable_hash(f"split{seed}", F.col(key))
    ranked = positions(df.withColumn("_h", h), [F.col(label).asc_nulls_first(), F.col("_h"), F.col(key)], "_pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    from pyspark.sql import Window
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_nc").over(
        Window.orderBy(F.col(label).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = sizes.withColumn("_ntest", F.floor(F.lit(test_fraction) * F.col("_nc") + 0.5))
    j = ranked.join(F.broadcast(sizes), ranked[label].eqNullSafe(sizes[label])).drop(sizes[label])
    rank_in_class = F.col("_pos") - F.col("_start")
    return j.withColumn(split_col, F.when(rank_in_class <= F.col("_ntest"), "test").otherwise("train")) \
        .drop("_h", "_pos", "_nc", "_start", "_ntest")


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int = 7, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 by rank within class of a seeded hash, so each fold keeps class shares."""
    h = stable_hash(f"fold{seed}", F.col(key))
    ranked = positions(df.withColumn("_h", h), [F.col(label).asc_nulls_first(), F.col("_h"), F.col(key)], "_pos")
    return ranked.withColumn(fold_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_h", "_pos")


def fit_scaling(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column over ``train`` (deviation 0 or none counts as 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = train.agg(*aggs).first()
    out = {}
    for c in cols:
        m = r[f"m_{c}"]
        s = r[f"s_{c}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if (s is None or s == 0) else float(s))
    return out


def apply_scaling(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})


def encode_passengers(df: DataFrame, embarked_mode, ticket_holders: DataFrame | None = None) -> DataFrame:
    """Raw model columns: Sex code, one-hot port and class, family and fare features."""
    sex = F.create_map(*[x for k, v in SEX_CODES.items() for x in (F.lit(k), F.lit(v))])
    emb = F.coalesce(F.col("Embarked"), F.lit(embarked_mode)) if embarked_mode is not None else F.col("Embarked")
    d = derived_features(df, ticket_holders).select("PassengerId", "family_size", "is_alone", "ticket_group_size", "fare_per_person")
    base = df.select("PassengerId", F.col("Survived").cast("int").alias("label"),
                     F.try_element_at(sex, F.col("Sex")).cast("double").alias("Sex"),
                     F.col("Age").cast("double").alias("Age"), F.col("cabin_score").cast("double").alias("cabin_score"),
                     *[F.when(emb == p, 1.0).otherwise(0.0).alias(f"Embarked_{p}") for p in ["C", "Q", "S"]],
                     *[F.when(F.col("Pclass") == k, 1.0).otherwise(0.0).alias(f"Pclass_{k}") for k in [1, 2, 3]])
    return base.join(d, "PassengerId").select(
        "PassengerId", "label", "Sex", "Age", F.col("family_size").cast("double"), F.col("is_alone").cast("double"),
        F.col("ticket_group_size").cast("double"), F.col("fare_per_person").cast("double"), "cabin_score",
        "Embarked_C", "Embarked_Q", "Embarked_S", "Pclass_1", "Pclass_2", "Pclass_3")


def prepare_features(passengers: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Model-ready table: split, label and the 13 features, with the Age median and the
    scaling fitted on training rows only. NULL features stay NULL."""
    return fit_features(passengers, test_fraction, seed)[0]


def fit_features(passengers: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> tuple[DataFrame, dict]:
    """The table of ``prepare_features`` and the statistics that ``apply_statistics`` needs for
    other passengers: the most frequent port, the median age, and mean and deviation per feature."""
    p = distinct_by_key(passengers, "PassengerId")
    split = stratified_split(p.select("PassengerId", "Survived"), "Survived", "PassengerId", test_fraction, seed) \
        .select("PassengerId", "split")
    statistics = {"port": mode_value(p, "Embarked")}
    enc = durable(encode_passengers(p, statistics["port"]).join(split, "PassengerId"))
    train = enc.where(F.col("split") == "train")
    statistics["age"] = median_value(train, "Age")
    statistics["scaling"] = fit_scaling(fill_age(train, statistics["age"]), SCALED)
    return apply_statistics(enc, statistics).select("PassengerId", "split", "label", *FEATURES), statistics


def fill_age(df: DataFrame, median: float | None) -> DataFrame:
    return df if median is None else df.withColumn("Age", F.coalesce(F.col("Age"), F.lit(median)))


def apply_statistics(encoded: DataFrame, statistics: dict) -> DataFrame:
    """Encoded passengers with missing ages filled in and features scaled as fitted."""
    return apply_scaling(fill_age(encoded, statistics["age"]), statistics["scaling"])
