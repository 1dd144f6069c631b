"""Row filters and projections. All are plain ``filter``/``select`` so Catalyst pushes them
into the Parquet scan (or a JDBC query) and prunes columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that are present; ignore the rest of the mapping."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                   strict: bool = False, numeric_only: bool = False) -> DataFrame:
    """Keep listed columns (only those present unless ``strict``), drop others, or keep numerics."""
    out = df
    if keep is not None:
        if strict:
            out = out.select(*keep)
        else:
            out = out.select(*[c for c in keep if c in out.columns])
    if drop:
        out = out.drop(*drop)
    if numeric_only:
        numeric = ("int", "bigint", "smallint", "tinyint", "double", "float", "decimal")
        out = out.select(*[n for n, t in out.dtypes if t.startswith(numeric)])
    return out


# A finite decimal number, with or without an exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def drop_invalid_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose value in any of ``cols`` is NULL or no finite number."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c).cast("string").rlike(NUMBER_PATTERN), F.lit(False))
    return df.where(cond)


def facet_filter(df: DataFrame, year: int | None, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Year equality AND one IN-list per facet. An empty list filters nothing; a non-empty one
    drops NULLs."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("year") == year)
    for c, values in lists.items():
        if values:
            cond = cond & F.col(c).isin(*values)
    return df.where(cond)


def linked_filter(df: DataFrame, selections: Mapping[str, str | None]) -> DataFrame:
    """Text equality for every set selection; unset ones and absent columns are skipped."""
    cond = F.lit(True)
    for c, v in selections.items():
        if v is not None and c in df.columns:
            cond = cond & (F.col(c).cast("string") == v)
    return df.where(cond)


def fetch(df: DataFrame, columns: Sequence[str], conditions: Mapping[str, object]) -> DataFrame:
    """Projection plus ANDed equalities; a ``None`` value matches no row (as SQL ``= NULL``)."""
    cond = F.lit(True)
    for c, v in conditions.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(F.coalesce(cond, F.lit(False))).select(*columns)


def name_filter(name: str | None = None, prefix: str | None = None, col: str = "name") -> Column:
    """Exact, case-sensitive ``name`` overrides a case-insensitive ``prefix`` (no trimming)."""
    if name is not None:
        return F.col(col) == name
    if prefix is not None:
        return F.startswith(F.lower(F.col(col)), F.lit(prefix.lower()))
    return F.lit(True)


def range_filter(col: str, lo: float | None = None, hi: float | None = None) -> Column:
    """Inclusive bounds, either optional; a NULL value fails any set bound."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return F.coalesce(cond, F.lit(False))


def type_filter(types: Sequence[str], col: str = "type") -> Column:
    """Membership in ``types``; an empty list matches nothing."""
    if not types:
        return F.lit(False)
    return F.col(col).isin(*types)


# Deletion windows before the reference instant, in days.
DELETED_WINDOWS = {"SINCE_YESTERDAY": 1, "SINCE_LAST_WEEK": 7}


def deleted_filter(mode: str = "NONE", as_of: datetime | None = None, col: str = "deleted_at") -> Column:
    """Live rows, plus deleted ones by ``mode``: NONE, ALL, SINCE_YESTERDAY, SINCE_LAST_WEEK.
    An ``as_of`` without a time zone is in UTC."""
    mode = mode.upper()
    if mode == "ALL":
        return F.lit(True)
    live = F.col(col).isNull()
    if mode == "NONE":
        return live
    if mode not in DELETED_WINDOWS:
        raise ValueError(f"unknown deleted mode {mode!r}")
    if as_of is None:
        raise ValueError("as_of is required for a deletion window")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    since = as_of - timedelta(days=DELETED_WINDOWS[mode])
    return live | (F.col(col) >= F.lit(since))
