"""Stored tables split into hash buckets of their key, so that a merge rewrites only buckets it changes.

A table is a Parquet folder partitioned by the column ``bucket``. Rewritten buckets replace the old
ones through Spark's dynamic partition overwrite; readers that run meanwhile may have to start again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wellspring.operators.staging import keep_first
from wellspring.sources.history import path_exists
from wellspring.sources.tables import COMPRESSION

#: Buckets of a table. Choose more for larger tables, so that one bucket fits a task; a table keeps its number.
BUCKETS = 64


def read_buckets(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table`` with their ``bucket``; none if nothing was stored yet."""
    schema = StructType([f for f in schema if f.name != "bucket"] + [StructField("bucket", IntegerType())])
    if not path_exists(spark, table, ("bucket=*",)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def replace_buckets(rows: DataFrame, table: str) -> None:
    """Replace the buckets that occur in ``rows`` and leave all others as they are."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
    writer.partitionBy("bucket").parquet(table)


def merge_latest_into(
    table: str, updates: DataFrame, key: str, order: Sequence[Column], merge: str | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``updates`` (one row per key) into ``table`` and return the rows of the changed buckets.

    New keys are inserted; a stored row is replaced only by one that comes earlier in ``order``, so
    merging the same updates again rewrites nothing. Only buckets with updates are read: first keys and
    order, which decide what changes, then whole rows of the buckets that do.

    A merge that is stopped while it replaces buckets can lose one. With a name, ``merge``, the merged rows
    are therefore stored beside the table first, and a stopped merge is finished by calling it again under
    that name, before any other merge. Without one they are written only once: the caller must then be able
    to merge again every row that the table ever got.
    """
    spark, pending = updates.sparkSession, f"{table.rstrip('/')}_merge"
    fresh = updates.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if merge is None:
        latest, changed = _merged_buckets(table, fresh, key, order)
        if changed != []:
            replace_buckets(latest, table)
        rows = read_buckets(spark, table, fresh.schema).select(*fresh.columns)
        return rows if changed is None else rows.where(F.col("bucket").isin(changed))
    schema = StructType([*fresh.schema, StructField("merge", StringType())])
    merged = read_buckets(spark, pending, schema)
    if not path_exists(spark, pending) or merged.where(F.col("merge") == merge).isEmpty():
        latest, _ = _merged_buckets(table, fresh, key, order)
        writer = latest.withColumn("merge", F.lit(merge)).write.mode("overwrite").option("compression", COMPRESSION)
        writer.partitionBy("bucket").parquet(pending)
        merged = read_buckets(spark, pending, schema)
    rows = merged.select(*fresh.columns)
    if not merged.isEmpty():
        replace_buckets(rows, table)
    return rows


def _merged_buckets(table: str, fresh: DataFrame, key: str, order: Sequence[Column]) -> tuple[DataFrame, list[int] | None]:
    """The new rows of the buckets that ``fresh`` changes, and their numbers; None stands for all, in a new table."""
    if not path_exists(fresh.sparkSession, table, ("bucket=*",)):
        return fresh.repartition("bucket"), None
    touched = [row[0] for row in fresh.select("bucket").distinct().collect()]  # at most one number per bucket
    stored = read_buckets(fresh.sparkSession, table, fresh.schema).where(F.col("bucket").isin(touched))
    both = stored.withColumn("updated", F.lit(False)).unionByName(fresh.withColumn("updated", F.lit(True)))
    newer = keep_first(both, ["bucket", key], [*order, F.col("updated")]).where("updated")
    changed = [row[0] for row in newer.select("bucket").distinct().collect()]
    rows = both.where(F.col("bucket").isin(changed)).repartition("bucket")
    return keep_first(rows, ["bucket", key], [*order, F.col("updated")]).drop("updated"), changed
