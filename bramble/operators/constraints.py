"""Schema rule checks for the workout tables: keys, uniqueness, references, NOT NULL,
lengths and decimal ranges, reported one row per (offending row, rule, column).

Duplicate keys are found with ``groupBy().count() > 1`` (map-side combined, so a key
repeated a billion times costs one partial count per task) and joined back to list every
copy; orphans are ``left_anti`` joins; the rest are row predicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Case- and accent-insensitive comparison for unique text columns.
UNIQUE_COLLATION = "UNICODE_CI_AI"


@dataclass
class TableRules:
    name: str
    key: str
    unique: list[str] = field(default_factory=list)
    nullable: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    exact_length: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)


# The workout schema's rules.
WORKOUT_RULES = [
    TableRules("body_parts", "b_bId", unique=["b_name"], nullable=["b_description"],
               max_length={"b_name": 50}),
    TableRules("exercises", "e_exerciseId", unique=["e_itemName"], nullable=["e_itemDescription"],
               max_length={"e_itemName": 100}, references={"e_bId": ("body_parts", "b_bId")}),
    TableRules("gym_users", "u_userId", unique=["u_username", "u_email"],
               max_length={"u_username": 50, "u_email": 100}, exact_length={"u_userPin": 4}),
    TableRules("records", "r_logId", ranges={"r_weight": (-999.99, 999.99)},
               references={"r_userId": ("gym_users", "u_userId"), "r_exerciseId": ("exercises", "e_exerciseId")}),
]


def _report(df: DataFrame, table: str, key: str, column: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"),
                     F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(column).cast("string").alias("value"))


def check_table(df: DataFrame, rules: TableRules, tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    key = rules.key
    dup_keys = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)
    out.append(_report(df.join(dup_keys, key, "left_semi"), rules.name, key, key, "pk"))
    for c in rules.unique:
        folded = F.collate(F.col(c), UNIQUE_COLLATION)
        dups = df.where(F.col(c).isNotNull()).groupBy(folded.alias("_u")).count().where(F.col("count") > 1) \
            .select("_u")
        hit = df.join(dups, folded == F.col("_u"), "left_semi")
        out.append(_report(hit, rules.name, key, c, "unique"))
    for c, (ref_table, ref_col) in rules.references.items():
        ref = tables[ref_table].select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull())
        orphans = df.where(F.col(c).isNotNull()).join(ref, F.col(c) == F.col("_ref"), "left_anti")
        out.append(_report(orphans, rules.name, key, c, "fk"))
    for c in df.columns:
        if c not in rules.nullable:
            out.append(_report(df.where(F.col(c).isNull()), rules.name, key, c, "not_null"))
    for c, n in rules.max_length.items():
        out.append(_report(df.where(F.length(c) > n), rules.name, key, c, "length"))
    for c, n in rules.exact_length.items():
        out.append(_report(df.where(F.length(c) != n), rules.name, key, c, "length"))
    for c, (lo, hi) in rules.ranges.items():
        out.append(_report(df.where((F.col(c) < lo) | (F.col(c) > hi)), rules.name, key, c, "range"))
    return out


def check_constraints(tables: dict[str, DataFrame], rules: list[TableRules] = WORKOUT_RULES) -> DataFrame:
    """Every rule violation across the tables as (table_name, row_id, column_name, rule, value)."""
    parts = []
    for r in rules:
        parts += check_table(tables[r.name], r, tables)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_remainder(df: DataFrame, violations: DataFrame, table: str, key: str) -> DataFrame:
    """Rows of ``table`` that break no rule: a non-NULL key not named by any violation."""
    bad = violations.where(F.col("table_name") == table).select(F.col("row_id").alias("_bad")).distinct()
    return df.where(F.col(key).isNotNull()).join(bad, F.col(key).cast("string") == F.col("_bad"), "left_anti")
