"""Local copies of a table that changes elsewhere, brought up to date with a report of the changes.

Every sync that finds changes writes the copy anew as the next version in its folder. A version
counts once it is complete, so a sync that stops halfway leaves the copy as it was, and jobs that
still read an older version are not disturbed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.sources.files import write_parquet


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """Number of the last complete version in ``folder``; None if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "version=*", "_SUCCESS"))
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(s.getPath().getParent().getName().split("=")[1]) for s in done), default=None)


def read_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """The copy as the last sync left it."""
    return spark.read.parquet(os.path.join(folder, f"version={newest_version(spark, folder)}"))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``, one row per changed key: insert, update or delete.

    For an update changed_columns names the differing columns in the order of ``new``, joined by
    commas. Two NULLs are equal, and so are two NaNs. The key must be unique and never NULL.
    """
    values = [c for c in new.columns if c != key]
    side = lambda df, name: df.select(key, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    differing = F.concat_ws(",", *[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values])
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete") \
        .when(differing != "", "update")
    return both.select(key, change.alias("change"), F.when(change == "update", differing).alias("changed_columns")) \
        .where(F.col("change").isNotNull())


def sync_mirror(current: DataFrame, folder: str, key: str) -> DataFrame:
    """Make the copy in ``folder`` equal to ``current`` and return the changes. The first sync
    inserts everything; one without changes writes no new version."""
    spark = current.sparkSession
    version = newest_version(spark, os.path.join(folder, "table"))
    old = current.limit(0) if version is None else read_mirror(spark, os.path.join(folder, "table"))
    following = 0 if version is None else version + 1
    report = os.path.join(folder, "changes", f"version={following}")
    changes = table_changes(old, current, key)
    write_parquet(changes, report)
    changes = spark.read.schema(changes.schema).parquet(report)
    if version is None or not changes.isEmpty():
        write_parquet(current, os.path.join(folder, "table", f"version={following}"))
    return changes
