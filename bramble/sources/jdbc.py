"""Operational database in, lake out: tables read over JDBC in parallel key ranges and written
as Parquet.

Each table is read by ``num_partitions`` tasks, each scanning one range of a numeric key, so
the copy of a large table runs on the whole cluster rather than through one connection. The
range bounds come from one MIN/MAX query that runs in the database. Filters and column
selections on the returned DataFrame are pushed into the SQL that each task sends.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The five workout tables and the numeric key each is split on.
WORKOUT_TABLE_KEYS = {
    "body_parts": "b_bId",
    "exercises": "e_exerciseId",
    "gym_users": "u_userId",
    "records": "r_logId",
    "set_events": "session_id",
}


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest ``column`` of ``table``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              num_partitions: int = 64, properties: Mapping[str, str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """``table`` as a DataFrame read in ``num_partitions`` ranges of ``column``.

    Without ``column``, or for an empty table, one task reads the table.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    parts = max(1, min(num_partitions, int(hi) - int(lo) + 1))
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=parts, properties=props)


def import_tables(spark: SparkSession, url: str, out_dir: str,
                  tables: Mapping[str, str | None] = WORKOUT_TABLE_KEYS, num_partitions: int = 64,
                  properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """Copy each table of ``tables`` (name -> split key) to ``out_dir``/<name>.parquet.

    Returns the written paths. A table is overwritten as a whole, so running the import
    again after a failure gives the same lake.
    """
    written = {}
    for name, key in tables.items():
        path = os.path.join(out_dir, f"{name}.parquet")
        read_jdbc(spark, url, name, key, num_partitions, properties).write.mode("overwrite").parquet(path)
        written[name] = path
    return written
