"""Stored search responses: a table with one JSON body per requested page becomes one row per
returned item, with the total the service reported for the whole search.

A response that failed (an error body, or text that is not JSON) is not raised: it keeps one
row with ``ok = false`` and the error message, so a batch of thousands of pages reports its
failures next to its results. Parsing runs on the JVM side with ``from_json``, one body per
row, so the pages are spread over the cluster like any other column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("code", T.StringType()), T.StructField("message", T.StringType())]))


def page_schema(item_schema: T.StructType) -> T.StructType:
    """Body of one page: the items under ``data``, the paging figures under ``metadata`` and,
    for a failed request, ``errors`` or a bare ``message``."""
    return T.StructType([
        T.StructField("data", T.ArrayType(item_schema)),
        T.StructField("metadata", T.StructType([
            T.StructField("currentOffset", T.LongType()), T.StructField("totalCount", T.LongType())])),
        T.StructField("errors", ERROR_SCHEMA),
        T.StructField("message", T.StringType())])


def flatten_json_pages(pages: DataFrame, item_schema: T.StructType, body_col: str = "body",
                       keep: Sequence[str] = ()) -> DataFrame:
    """One row per item of every page, plus one row per failed or empty page.

    Output: the ``keep`` columns of the page, ``ok``, ``position`` (0-based place of the item
    in its page, NULL for a page without items), ``total_count``, ``current_offset``,
    ``error`` and the item fields. ``ok`` is true when the body parsed, carries ``data`` and
    no error.
    """
    parsed = pages.select(*keep, F.from_json(F.col(body_col), page_schema(item_schema),
                                             {"mode": "PERMISSIVE"}).alias("_p"),
                          F.get_json_object(F.col(body_col), "$").isNull().alias("_bad"))
    err = F.coalesce(F.col("_p.errors")[0]["message"], F.col("_p.message"))
    ok = ~F.col("_bad") & F.col("_p.data").isNotNull() & err.isNull()
    with_flag = parsed.select(
        *keep, F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(F.col("_bad"), F.lit("response is not JSON")).otherwise(
            F.when(F.col("_p.data").isNull() & err.isNull(), F.lit("response has no data")).otherwise(err)
        ).alias("error"),
        F.col("_p.metadata.totalCount").alias("total_count"),
        F.col("_p.metadata.currentOffset").alias("current_offset"),
        F.col("_p.data").alias("_items"))
    exploded = with_flag.select(*keep, "ok", "error", "total_count", "current_offset",
                                F.posexplode_outer("_items").alias("position", "_item"))
    return exploded.select(*keep, "ok", "position", "total_count", "current_offset", "error",
                           *[F.col("_item").getField(f.name).alias(f.name) for f in item_schema.fields])
