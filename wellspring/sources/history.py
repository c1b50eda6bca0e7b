"""Append-only raw history of delivered files."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wellspring.functions import utc_date
from wellspring.sources.tables import COMPRESSION


def path_exists(spark: SparkSession, path: str, markers: tuple[str, ...] = ("_SUCCESS", "*/_SUCCESS")) -> bool:
    """True when a write into ``path`` or one of its folders was committed, or ``path`` holds other ``markers``.

    What a stopped job left behind before its commit doesn't count.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, marker)) or []) > 0 for marker in markers)


def append_files(
    rows: DataFrame,
    history: str,
    keys: tuple[str, ...] = ("file_id", "line_no"),
    ts_col: str = "load_ts_utc",
    partition_col: str = "load_date",
    all_new: bool = False,
    order: tuple[str, ...] = (),
) -> int:
    """Append the delivered lines not yet in ``history``, partitioned by the UTC day of ``ts_col``.

    A line whose ``keys`` are already stored is skipped, so a re-run adds nothing twice, and the
    rest of a file that came in parts, or of an append that was stopped, is still added. Copies
    of a line within one append are all kept. Nothing already stored is rewritten. Stored lines
    are looked up only in the load days of the new ones, and not at all with ``all_new``: the caller
    vouches that none is stored. Returns the number of rows appended.

    The lines of a day are brought together before they are written, so the number of files follows
    the days and their size. ``order`` names columns of ``rows`` by which the lines of a day are
    sorted before ``keys``; they aren't stored.
    """
    spark = rows.sparkSession
    fresh = rows.withColumn(partition_col, utc_date(ts_col))
    if not all_new and path_exists(spark, history):
        days = [r[0] for r in fresh.select(partition_col).distinct().collect()]
        stored = spark.read.schema(fresh.drop(*order).schema).parquet(history).where(F.col(partition_col).isin(days))
        stored = stored.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        fresh = fresh.join(stored, reduce(and_, same), "left_anti")
    counted = Observation()
    fresh = fresh.observe(counted, F.count(F.lit(1)).alias("rows"))
    by_day = fresh.hint("rebalance", F.col(partition_col)).sortWithinPartitions(partition_col, *order, *keys).drop(*order)
    by_day.write.mode("append").option("compression", COMPRESSION).partitionBy(partition_col).parquet(history)
    return counted.get["rows"]


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.parquet(history)
