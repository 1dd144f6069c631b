"""Text dumps of a MySQL database read into typed tables, without a database.

A dump holds table definitions, one column per line, and INSERT lines with many rows each. Line
breaks inside text are escaped, so every INSERT line stands for itself and the file is read in
parallel. Rows and values are taken apart by patterns that step over quoted text as a whole.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.session import durable
from bramble.sources.files import write_parquet

# Quoted text, a row of values, and one value. They never step back, so long texts need no deep stack.
TEXT = r"'(?:[^'\\]++|\\.)*+'"
ROW = rf"(?s)\((?:[^'()]++|{TEXT})*+\)"
VALUE = rf"(?s){TEXT}|[^',]++"

INSERT = r"^INSERT INTO `([^`]+)` VALUES "


def column_type(sql_type: str) -> T.DataType:
    """The Spark type of a column. All integers become BIGINT, as ids outgrow the type they began with."""
    name, _, size = sql_type.lower().partition("(")
    if name.endswith("int"):
        return T.LongType()
    if name in ("decimal", "numeric"):
        return T.DecimalType(*[int(n) for n in size.rstrip(")").split(",")])
    return {"date": T.DateType(), "datetime": T.TimestampNTZType(), "timestamp": T.TimestampNTZType(),
            "double": T.DoubleType(), "float": T.DoubleType()}.get(name, T.StringType())


def unescaped(text: Column) -> Column:
    """Text without its backslashes: line breaks and NUL have letters of their own, all else stands for itself."""
    plain = lambda c: F.when(c == r"\n", "\n").when(c == r"\r", "\r").when(c == r"\t", "\t").when(c == r"\0", "\0") \
        .when(c == r"\Z", "\x1a").when(c.startswith("\\"), F.substring(c, 2, 1)).otherwise(c)
    parts = F.regexp_extract_all(text, F.lit(r"(?s)[^\\]++|\\."), F.lit(0))
    return F.when(text.contains("\\"), F.array_join(F.transform(parts, plain), "")).otherwise(text)


def dump_schemas(lines: DataFrame) -> dict[str, T.StructType]:
    """The columns of every table that the dump defines."""
    defined = lines.where(F.col("value").rlike(r"^(CREATE TABLE|  ) ?`")).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value").collect()
    schemas: dict[str, T.StructType] = {}
    for row in sorted(defined):
        name, rest = re.match(r"[^`]*`([^`]+)` ?(.*)", row["value"]).groups()
        if row["value"].startswith("CREATE TABLE"):
            schemas[name] = table = T.StructType()
        else:
            table.add(name, column_type(re.match(r"\w+(\([^)]*\))?", rest)[0]))
    return schemas


def import_dump(spark: SparkSession, path: str, out_dir: str) -> dict[str, DataFrame]:
    """Write every table of the dump at ``path`` as Parquet under ``out_dir`` and return the tables by
    name. Tables without rows are written too. A value that does not fit its column's type fails."""
    lines = spark.read.text(path)
    rows = F.explode(F.regexp_extract_all(F.regexp_replace("value", INSERT, ""), F.lit(ROW), F.lit(0)))
    inserted = lines.where(F.col("value").startswith("INSERT INTO `")) \
        .select(F.regexp_extract("value", INSERT, 1).alias("table_name"), rows.alias("row"))
    values = F.regexp_extract_all(F.expr("substring(row, 2, length(row) - 2)"), F.lit(VALUE), F.lit(0))
    text = lambda v: F.when(v.startswith("'"), unescaped(F.substring(v, F.lit(2), F.length(v) - 2))).when(v != "NULL", v)
    cells = durable(inserted.select("table_name", F.transform(values, text).alias("cells")))
    tables = {}
    for name, schema in dump_schemas(lines).items():
        table = cells.where(F.col("table_name") == name).select(
            *[F.col("cells")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
        write_parquet(table, os.path.join(out_dir, name))
        tables[name] = spark.read.schema(schema).parquet(os.path.join(out_dir, name))
    return tables
